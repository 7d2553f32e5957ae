"""Analysis datasets built from activities using temporal joins."""
