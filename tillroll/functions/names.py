"""Column expressions for splitting and capitalising personal names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    instr,
    left,
    lit,
    lower,
    substr,
    substring_index,
    upper,
    when,
)


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split text on the first separator. The second part is null if the separator is not found."""
    position = instr(text, separator)
    suffix = when(position > 0, substr(text, position + len(separator)))
    return substring_index(text, separator, 1), suffix


def capitalise(name: Column, lower_rest: bool = False) -> Column:
    """Upper-case only the first character, unlike ``initcap``, which capitalises every word."""
    # With the default collation, case conversion of non-ASCII text depends on the executor's
    # locale. For example, a Turkish locale would lower-case I to a dotless i.
    text = collate(name, "UNICODE")
    first = left(text, lit(1))
    rest = substr(text, lit(2))
    return concat(upper(first), lower(rest) if lower_rest else rest).cast("string")
