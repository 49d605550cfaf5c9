"""Table operators: choosing the latest copy of a key, upserting, replacing,
counting and checking tables."""

from vitals.operators.latest import keep_latest, require_keys
from vitals.operators.store import Warehouse

__all__ = ["Warehouse", "keep_latest", "require_keys"]
