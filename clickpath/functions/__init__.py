"""Column expressions shared by the operators."""

from clickpath.functions.columns import (
    decode_key,
    encode_key,
    hex_id,
    key_cols,
    null_spread,
    sort_partitions,
    whole_millis,
    whole_seconds,
)
from clickpath.functions.storage import checkpoint_root, fresh_folder, stored

__all__ = ["checkpoint_root", "fresh_folder", "decode_key", "encode_key", "hex_id", "key_cols", "null_spread", "sort_partitions", "stored", "whole_millis", "whole_seconds"]
