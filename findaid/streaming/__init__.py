"""Tables updated incrementally as responses arrive. `sql/` defines each final result in plain SQL."""
