"""Text expressions: keyword tests, address parsing, location ids, title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerisk.rules import KeywordFlag

# Words that may open a two-word town name in the strict legacy address parse.
TOWN_PREFIXES: tuple[str, ...] = ("New", "North", "South", "East", "West", "Fall", "Great")

STRICT_ADDRESS = (
    r"^.+? ((?:(?:" + "|".join(TOWN_PREFIXES) + r") )?[A-Z][a-z]+) ([A-Z]{2}) ([0-9]{5}) US$"
)
LOOSE_ADDRESS = r"^.+? ([A-Za-z .'\-]+) ([A-Z]{2}) ([0-9]{5}) US$"
LOWER_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12},"


def upper_text(col: str | Column) -> Column:
    """Upper-cased text with NULL read as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.coalesce(c, F.lit("")))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyword_hit_sql(rule: KeywordFlag, column: str) -> str:
    """Whether an upper-cased column contains any term, or any whole word, of a rule, as one SQL expression.

    Built as text so a rule with many terms is a single expression for the
    planner rather than one client call per term.
    """
    ref = f"`{column}`"
    tests = [f"contains({ref}, {_sql_text(t)})" for t in rule.terms]
    tests += [f"({ref} RLIKE {_sql_text(chr(92) + 'b' + w + chr(92) + 'b')})" for w in rule.words]
    return "(" + " OR ".join(tests) + ")" if tests else "false"


def empty_to_null(col: str | Column) -> Column:
    """The text, with the empty string read as NULL (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def slug(col: Column) -> Column:
    """Lower case, with every run of characters outside a-z0-9 turned into '_'."""
    return F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")


def location_id(city: Column, state: Column, null_as: str | None = None) -> Column:
    """``<city>_<state>`` slug; with ``null_as`` a NULL part becomes that word first."""
    if null_as is not None:
        city = F.coalesce(city, F.lit(null_as))
        state = F.coalesce(state, F.lit(null_as))
    return F.concat_ws("_", slug(city), slug(state))


def word_case(col: Column) -> Column:
    """Blank-separated word case: first letter upper, the rest lower; blanks kept."""
    return F.initcap(col)


def title_case(col: Column) -> Column:
    """Letter-run title case: a letter after a non-letter (or at the start) is upper, others lower.

    Unlike :func:`word_case`, hyphens and apostrophes start a new word
    ('Marlow-By-The-Lake'). Evaluated per character with a higher-order
    function, so it stays inside generated code.
    """
    n = F.length(col)
    pieces = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.when(
            (i == 1) | ~F.substring(col, i - 1, 1).rlike(r"^\p{L}$"),
            F.upper(F.substring(col, i, 1)),
        ).otherwise(F.lower(F.substring(col, i, 1))),
    )
    return F.when(n == 0, F.lit("")).otherwise(F.array_join(pieces, ""))


def parse_address(address: Column, pattern: str = STRICT_ADDRESS) -> tuple[Column, Column, Column]:
    """(city, state, zip) from an address tail; empty strings when it does not match."""
    return (
        F.regexp_extract(address, pattern, 1),
        F.regexp_extract(address, pattern, 2),
        F.regexp_extract(address, pattern, 3),
    )


def event_id(location: Column, fetched_at: Column) -> Column:
    """``<location_id>-<fetch time in epoch milliseconds>``."""
    return F.concat(location, F.lit("-"), F.unix_millis(fetched_at).cast("string"))
