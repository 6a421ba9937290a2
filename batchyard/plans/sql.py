"""DuckDB SQL fragments shared across packages."""


def _int32_hash_sql(list_expr: str, seed: int) -> str:
    unsigned_hash = f"list_reduce({list_expr}, lambda h, u: (31 * h + u) & 4294967295, {seed}::BIGINT)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"


def bytes_hash_sql(blob: str, seed: int = 1) -> str:
    """Return SQL for the 32-bit hash of a BLOB expression's signed bytes."""
    signed_byte = "(('0x' || pair)::BIGINT + 128) % 256 - 128"
    return _int32_hash_sql(
        f"[{signed_byte} FOR pair IN regexp_extract_all(hex({blob}), '..')]", seed
    )


def text_hash_sql(text: str) -> str:
    """Return SQL for the 32-bit hash of a text expression's UTF-16 code units."""
    code_points = (
        f"[unicode(letter)::BIGINT FOR letter IN regexp_extract_all({text}, '(?s).')]"
    )
    code_units = "if(c < 65536, [c], [55296 + ((c - 65536) >> 10), 56320 + (c & 1023)])"
    return _int32_hash_sql(f"flatten([{code_units} FOR c IN {code_points}])", 0)
