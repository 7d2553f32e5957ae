"""Test data builders. All IDs, addresses and malformed strings are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchpath.functions.times import DAY, EPOCH, HOUR, to_micros, utc
from touchpath.quality.feed import FEED_ACTIVITIES
from touchpath.sources.schemas import EVENT_SCHEMA, TABLE_SCHEMAS
from touchpath.sources.tables import table_location

START = utc(2024, 1, 1)
MINUTE = timedelta(minutes=1)
TICK = timedelta(microseconds=1)

BOT_ID = "robot"

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "(not set)",
    "null",
    'say "hi", \\ok',
    "two\r\nlines\n",
    "\t\x01",
    "é",
    "￮",
    "😀",
]


def at(minute: float) -> datetime:
    return START + minute * MINUTE


def entry(key: str | None, value: str | int | float | None) -> dict:
    """Build a key-value entry for ``event_params``."""
    value_field = {int: "int_value", float: "double_value"}.get(
        type(value), "string_value"
    )
    return {"key": key, "value": {value_field: value}}


def event(
    name: str, cookie: str | None, minute: float, session: int | None = 1, **overrides
) -> dict:
    """Build a raw event. Extra keyword arguments set matching export columns; the rest become event parameters."""
    columns = {
        key: overrides.pop(key)
        for key in TABLE_SCHEMAS["web_events"].names
        if key in overrides
    }
    params = ({} if session is None else {"ga_session_id": session}) | overrides
    return {
        "event_date": f"{at(minute):%Y%m%d}",
        "event_timestamp": to_micros(at(minute) - EPOCH),
        "event_name": name,
        "event_params": [entry(key, value) for key, value in params.items()],
        "user_pseudo_id": cookie,
        "shard": f"{at(minute):%Y%m%d}",
        "loaded_at": at(minute) + HOUR,
    } | columns


def start(
    cookie: str | None, minute: float, session: int | None = 1, **overrides
) -> dict:
    return event("session_start", cookie, minute, session, **overrides)


def submit(
    cookie: str | None, minute: float, session: int | None = 1, **overrides
) -> dict:
    return event("form_submit", cookie, minute, session, **overrides)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_location(str(data_dir), name)
        )
    return str(data_dir)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with ties, nulls, duplicates and boundary values, with a third of rows from one bot."""
    rng = Random(seed)
    return {
        "web_events": _add_duplicates(rng, [_random_event(rng) for _ in range(1500)]),
        "export_lines": [
            {"line_id": n, "file_name": f"part-{n % 3}", "line": _random_json_line(rng)}
            for n in range(200)
        ],
        "activity_feed": _add_duplicates(
            rng, [_random_activity(rng, n) for n in range(900)]
        ),
        "cookie_links": _add_duplicates(
            rng, [_random_link(rng) for _ in range(30)] + _random_cookie_renewals(rng)
        ),
        "visitor_emails": _add_duplicates(
            rng, [_random_email_capture(rng) for _ in range(150)]
        ),
        "crm_contacts": [_random_contact(rng, n) for n in range(150)],
        "crm_accounts": [_random_account(rng, n) for n in range(120)],
        "campaign_costs": _add_duplicates(rng, [_random_cost(rng) for _ in range(150)]),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.15):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_cookie(rng: Random) -> str | None:
    if rng.random() < 1 / 3:
        return BOT_ID
    return _maybe_edge_case(
        rng, f"v{rng.randrange(70)}", None, None, *EDGE_CASE_STRINGS[-3:], ""
    )


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([0, 1, 6, 7, 30, 31, 59, 60, 77, 90, 91, 97, 120])
    return (
        START
        + day * DAY
        + rng.choice([0, 0, 10, 30, 60, 75]) * MINUTE
        + rng.choice([0, 0, 0, 1, -1]) * TICK
    )


def _random_label(rng: Random, field: str) -> str | None:
    common_values = {
        "source": ["search", "(direct)", "Search"],
        "medium": ["cpc", "(none)", "email"],
    }.get(field, ["a", "b"])
    return _maybe_edge_case(rng, rng.choice([None, *common_values]), *EDGE_CASE_STRINGS)


def _random_event(rng: Random) -> dict:
    cookie = _random_cookie(rng)
    event_time = _random_timestamp(rng)
    session = rng.randrange(2000 if cookie == BOT_ID and rng.random() < 0.8 else 6)
    page = rng.choice(["/", "/a?x=1", "/a#top?", "/A", "?x", "/b\n/c?"])
    params = [
        entry("ga_session_id", _maybe_edge_case(rng, session, None, str(session))),
        entry("page_location", _maybe_edge_case(rng, page, None, "")),
        entry("value", 1.5),
        *(
            entry(key, _random_label(rng, key))
            for key in ("source", "medium", "campaign", "gclid", "page_referrer")
        ),
        entry("form_id", rng.choice(["demo", "demo", "Demo", None])),
        _maybe_edge_case(
            rng,
            entry("title", "Home"),
            None,
            entry(None, "x"),
            entry("source", "twice"),
            {"key": "form_id"},
        ),
    ]
    params = [param for param in params if rng.random() < 0.9]
    rng.shuffle(params)
    event_names = (
        ["session_start"] * 6
        + ["form_submit", "form_start"] * 2
        + ["generated_lead", "file_download"]
    )
    traffic_source_fields = {
        "manual_source": "source",
        "manual_medium": "medium",
        "manual_campaign_name": "name",
        "gclid": "gclid",
    }
    return {
        "event_date": _maybe_edge_case(
            rng,
            f"{event_time:%Y%m%d}",
            "20240230",
            "2024011",
            "2024-01-01",
            "20240101\n",
            "",
        ),
        "event_timestamp": to_micros(event_time - EPOCH),
        "event_name": _maybe_edge_case(
            rng,
            rng.choice(event_names),
            "page_view",
            "Form_Submit",
            "session_start ",
            "",
        ),
        "event_params": _maybe_edge_case(rng, params, None, [], share=0.05),
        "user_id": _maybe_edge_case(
            rng, None, "", "v1", f"member{rng.randrange(30)}", share=0.02
        ),
        "user_pseudo_id": cookie,
        "traffic_source": {"source": "never used"},
        "session_traffic_source_last_click": _maybe_edge_case(
            rng,
            {
                field: _random_label(rng, field)
                for field in ("source", "medium", "campaign")
            },
            None,
            {},
        ),
        "collected_traffic_source": _maybe_edge_case(
            rng,
            {
                name: _random_label(rng, field)
                for name, field in traffic_source_fields.items()
            },
            None,
            share=0.5,
        ),
        "device": _maybe_edge_case(
            rng, {"category": rng.choice(["mobile", "desktop", None])}, None
        ),
        "geo": _maybe_edge_case(
            rng, {"country": rng.choice(["Peru", "peru", "", None])}, None
        ),
        "shard": f"{'intraday_' if event_time > START + 119 * DAY or rng.random() < 0.1 else ''}{event_time:%Y%m%d}",
        "loaded_at": event_time
        + rng.choice([0, 1, 1, 48, 72, 960]) * HOUR
        + rng.choice([0, 0, 1]) * TICK,
    }


def _random_json_line(rng: Random) -> str | None:
    fields = {
        name: value
        for name, value in _random_event(rng).items()
        if name in EVENT_SCHEMA.names
    }
    timestamp = fields["event_timestamp"]
    fields["event_timestamp"] = _maybe_edge_case(
        rng,
        rng.choice([timestamp, str(timestamp)]),
        None,
        1.5,
        "1e3",
        "-1",
        2**63,
        True,
    )
    fields["event_name"] = _maybe_edge_case(
        rng, fields["event_name"], None, 7, ["form_submit"]
    )
    fields["event_date"] = _maybe_edge_case(
        rng, fields["event_date"], 20240101, None, share=0.05
    )
    fields["user_pseudo_id"] = _maybe_edge_case(
        rng, fields["user_pseudo_id"], 12, {"id": "v1"}
    )
    text = json.dumps(
        fields | {"unknown": {"event_name": "inner"}}, ensure_ascii=rng.random() < 0.5
    )
    return _maybe_edge_case(
        rng,
        text,
        None,
        "",
        " ",
        text[:-9],
        f"[{text}]",
        text + text,
        f" {text}\n",
        "null",
        "7",
    )


def _random_activity(rng: Random, index: int) -> dict:
    values = [
        None,
        "team",
        "007",
        "-3",
        12,
        -4,
        2.5,
        True,
        2**63,
        ["a"],
        {"plan": "inner"},
        *EDGE_CASE_STRINGS,
    ]
    features = {
        key: rng.choice(values)
        for key in rng.sample(["campaign", "plan", "seats", "Plan", "note"], 3)
    }
    text = json.dumps(
        features, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return {
        "activity_id": f"{rng.choice(EDGE_CASE_STRINGS[-3:])}{index}",
        "ts": _maybe_edge_case(rng, _random_timestamp(rng), None, share=0.05),
        "customer": _random_cookie(rng),
        "activity": _maybe_edge_case(
            rng, rng.choice(FEED_ACTIVITIES), None, "Deal_Won", "session_started", ""
        ),
        "revenue_impact": _maybe_edge_case(
            rng, rng.randrange(-500, 5000) / 10, None, 0.0
        ),
        "feature_json": _maybe_edge_case(
            rng,
            text,
            None,
            "",
            text[:-1],
            f"{text} x",
            f"[{text}]",
            '{"plan":1,"plan":2}',
        ),
    }


def _random_link(rng: Random) -> dict:
    src, dst = (
        _maybe_edge_case(rng, f"v{rng.randrange(80)}", None, "", BOT_ID, "😀")
        for _ in range(2)
    )
    return {
        "user_pseudo_id": src,
        "linked_pseudo_id": dst,
        "linked_at": _random_timestamp(rng),
    }


def _random_cookie_renewals(rng: Random) -> list[dict]:
    """Link two visitors through a long chain of cookies with no events, and make the bot a high-degree node."""
    chain = ["v2", *rng.sample([f"renewed{n}" for n in range(100)], 100), "v3"]
    edges = [
        *zip(chain, chain[1:]),
        *((BOT_ID, f"{rng.choice('az')}{n}") for n in range(90)),
    ]
    return [
        {
            "user_pseudo_id": src,
            "linked_pseudo_id": dst,
            "linked_at": _random_timestamp(rng),
        }
        for src, dst in edges
    ]


def _random_email(rng: Random) -> str | None:
    address = (
        "junk@test.example"
        if rng.random() < 1 / 3
        else f"é{rng.randrange(60)}@firm.example"
    )
    return _maybe_edge_case(
        rng,
        address,
        None,
        "",
        " ",
        address.upper(),
        f"  {address} ",
        f"\t{address}",
        share=0.3,
    )


def _random_email_capture(rng: Random) -> dict:
    cookie = _maybe_edge_case(rng, _random_cookie(rng), "unseen")
    return {"user_pseudo_id": cookie, "email": _random_email(rng), "captured_at": START}


def _random_account_id(rng: Random) -> str | None:
    if rng.random() < 1 / 3:
        return "firm0"
    return _maybe_edge_case(rng, f"firm{rng.randrange(120)}", None, "gone", "Firm1")


def _random_contact(rng: Random, index: int) -> dict:
    email = _random_email(rng)
    account_id = _random_account_id(rng)
    return {
        "contact_id": f"p{index}",
        "email": email,
        "account_id": account_id,
        "created_at": START,
    }


def _random_account(rng: Random, index: int) -> dict:
    # Cover a root, a self-reference, a three-node cycle and a hierarchy 20 levels deep.
    fixed_parents = {
        0: None,
        1: "firm1",
        2: "firm3",
        3: "firm4",
        4: "firm2",
        5: "firm0",
    }
    fixed_parents |= {n: f"firm{n - 1}" for n in range(6, 25)}
    parent_id = fixed_parents.get(index, _random_account_id(rng))
    return {
        "account_id": f"firm{index}",
        "account_name": f"Firm {index % 50}",
        "parent_account_id": parent_id,
    }


def _random_cost(rng: Random) -> dict:
    return {
        "cost_date": date(2024, rng.randint(1, 5), rng.randint(1, 2)),
        "source": rng.choice(["search", "Search"]),
        "medium": "cpc",
        "campaign": rng.choice(["a", "b", "", None]),
        "cost": _maybe_edge_case(
            rng, Decimal(rng.randrange(-100, 99_999)) / 100, None, share=0.3
        ),
        "reported_at": START + rng.randrange(2) * DAY,
    }
