"""String normalisation for missing values, whitespace, issuer names and issuer IDs."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_substr,
    upper,
    when,
)

# Strings that represent a missing value in source data, matched exactly.
NULL_TOKENS = (
    "",
    "nan",
    "NaN",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

# Legal suffixes and generic words that do not help distinguish issuers.
NAME_STOP_WORDS = (
    "LLC",
    "LP",
    "LTD",
    "INC",
    "CORP",
    "FUND",
    "PARTNERS",
    "CAPITAL",
    "GROUP",
    "CO",
)

ISSUER_ID_WIDTH = 10

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"

# Java lookbehind operates on full code points only if the pattern contains one above U+FFFF,
# hence the seemingly redundant character at the end.
_WORD_CHAR_PATTERN = "[\\p{L}\\p{N}_\U00010400]"

# Java matches an explicit character list several times faster than a union of ranges.
_KEY_WORD_PATTERN = f"[{string.ascii_uppercase}{string.digits}]+"


def nullify_tokens(
    columns: Iterable[str], tokens: Sequence[str] = NULL_TOKENS
) -> dict[str, Column]:
    """Return expressions that cast `columns` to string and replace null tokens with null."""
    token_array = lit(list(tokens))
    string_cols = {name: col(name).cast("string") for name in columns}
    return {
        name: when(~array_contains(token_array, text), text)
        for name, text in string_cols.items()
    }


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; return null if the result is empty."""
    return regexp_substr(
        text, lit(f"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?")
    )


def is_not_blank(text: Column) -> Column:
    """Return whether `text` has a non-whitespace character. Null input yields false, not null."""
    return text.isNotNull() & text.rlike(_NON_WHITESPACE_PATTERN)


def name_key(name: Column, stop_words: Sequence[str] = NAME_STOP_WORDS) -> Column:
    """Normalise an issuer name to a match key: words of A-Z and digits, with stop words removed.

    Stop words are matched before punctuation is stripped, so `Zov LP` becomes `ZOV` but
    `Zov, L.P.` becomes `ZOV LP`. A name containing only stop words yields an empty key.
    """
    initials = "".join(word[0] for word in stop_words)
    alternation = "|".join(stop_words)
    stop_word_pattern = f"(?=[{initials}])(?<!{_WORD_CHAR_PATTERN})(?:{alternation})(?!{_WORD_CHAR_PATTERN})"
    # Stop words match outside the capture group; unsupported characters do not match at all.
    token_pattern = rf"{stop_word_pattern}|({_KEY_WORD_PATTERN} ?|\p{{IsWhite_Space}})"
    cleaned = array_join(regexp_extract_all(upper(name), lit(token_pattern), 1), "")
    return array_join(regexp_extract_all(cleaned, lit(_KEY_WORD_PATTERN), 0), " ")


def issuer_id(cik: Column) -> Column:
    """Zero-pad a CIK of one to ten digits to ten digits; return null for anything else."""
    return when(cik.rlike(rf"\A[0-9]{{1,{ISSUER_ID_WIDTH}}}\z"), pad_issuer_id(cik))


def pad_issuer_id(number: Column) -> Column:
    return lpad(number.cast("string"), ISSUER_ID_WIDTH, "0")
