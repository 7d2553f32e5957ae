"""Expression helpers for event parameters, strict JSON parsing and UTC timestamps."""
