"""Column expressions for cutting text into tokens and sentences with exact spans.

Spans are 0-based, inclusive and counted in code points, the unit Spark's
``length`` and ``substring`` use. Pieces are extracted on the JVM with
``regexp_extract_all`` so that they tile the text exactly; their starts are
the exclusive prefix sums of their lengths, computed by one vectorised Arrow
function (a numpy cumsum over the flattened lists), which keeps the cost
linear in the text size however long a document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomtext.functions.vectorised import arrow_function

# A token: a run of letters and digits with inner apostrophes, dots or
# hyphens, or any single character that is neither white space, letter nor digit.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"
# Tokens plus the white-space runs between them: these pieces tile any text.
PIECE_PATTERN = TOKEN_PATTERN + r"|\s+"

WHITE_SPACE = " \t\r\n\f\u000b"

# Words after which a '.' does not end a sentence (case as listed).
DEFAULT_ABBREVIATIONS = (
    "Inc.", "Ltd.", "Corp.", "Dr.", "Mr.", "Mrs.", "Ms.", "St.", "Mt.",
    "e.g.", "i.e.", "etc.", "vs.", "U.K.", "U.S.",
)


def _exclusive_prefix(lists: pa.ListArray) -> pa.ListArray:
    """Per-list exclusive prefix sums, one numpy pass over all values."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    total = np.concatenate([[0], np.cumsum(values)])
    starts = total[:-1] - np.repeat(total[offsets[:-1]], np.diff(offsets))
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32), type=pa.int32()),
        pa.array(starts.astype(np.int32), type=pa.int32()),
        mask=lists.is_null(),
    )


def _prefix_offsets(lengths: pa.Array) -> pa.Array:
    """Exclusive prefix sums of each list of lengths: the start of every piece."""
    return _exclusive_prefix(lengths)


def _nested_prefix_offsets(lengths: pa.Array) -> pa.Array:
    """``prefix_offsets`` applied to every inner list of a list of lists."""
    outer = lengths.offsets.to_numpy().astype(np.int64)
    outer = outer - outer[0]
    inner = lengths.flatten()
    return pa.ListArray.from_arrays(pa.array(outer.astype(np.int32), type=pa.int32()),
                                    _exclusive_prefix(inner), mask=lengths.is_null())


prefix_offsets = arrow_function(_prefix_offsets, T.ArrayType(T.IntegerType()))
nested_prefix_offsets = arrow_function(_nested_prefix_offsets, T.ArrayType(T.ArrayType(T.IntegerType())))


def token_pieces(text: Column) -> Column:
    """Tokens and white-space runs of ``text``; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0), F.array().cast("array<string>"))


def spans_from_pieces(pieces: Column, starts: Column, shift: Column | int = 0) -> Column:
    """Non-blank pieces as ``struct(begin, end, result)``, shifted by ``shift``."""
    shift_col = shift if isinstance(shift, Column) else F.lit(shift)
    spans = F.zip_with(
        pieces, starts,
        lambda p, b: F.struct(
            (b + shift_col).cast("int").alias("begin"),
            (b + shift_col + F.length(p) - 1).cast("int").alias("end"),
            p.alias("result"),
        ),
    )
    return F.filter(spans, lambda s: ~s["result"].rlike(r"^\s"))


def token_spans(text: Column) -> Column:
    """``array<struct<begin:int,end:int,result:string>>`` of the tokens of ``text``.

    Callers should bind the result to a column before using it in lambdas.
    """
    pieces = token_pieces(text)
    return spans_from_pieces(pieces, prefix_offsets(F.transform(pieces, F.length)))


def _sentence_break_pattern(abbreviations) -> str:
    stems = []
    for word in abbreviations:
        stem = word[:-1] if word.endswith(".") else word
        stems.append("".join("\\" + ch if not ch.isalnum() else ch for ch in stem))
    not_abbr = "(?<!(?<!\\p{L})(?:" + "|".join(stems) + "))" if stems else ""
    not_initial = "(?<!(?<![\\p{L}'\u2019-])\\p{L})"
    # '.' after an abbreviation or a letter of its own (not the t of "can't") does not end a sentence;
    # '!' and '?' always do when white space or the end follows. The breaks are places, so the pieces tile the text.
    ends = "(?<=(?:" + not_abbr + not_initial + "\\.)|[!?])(?=\\s|$)"
    return ends + "|(?<=\\n)|(?<=\\r)(?!\\n)"


def sentence_pieces(text: Column, abbreviations=DEFAULT_ABBREVIATIONS) -> Column:
    """``text`` cut after each sentence end: strings that tile it, white space included; none for null."""
    return F.coalesce(F.split(text, _sentence_break_pattern(abbreviations)), F.array().cast("array<string>"))


def sentence_spans(text: Column, abbreviations=DEFAULT_ABBREVIATIONS) -> Column:
    """``array<struct<begin:int,end:int,result:string>>`` of trimmed sentences.

    A sentence ends after '.', '!' or '?' followed by white space or the end,
    and at each line break; not after a listed abbreviation or an initial.
    """
    pieces = sentence_pieces(text, abbreviations)
    starts = prefix_offsets(F.transform(pieces, F.length))
    raw = F.zip_with(
        pieces, starts,
        lambda p, b: F.struct(
            (b + F.length(p) - F.length(_ltrim_ws(p))).alias("begin"),
            _trim_ws(p).alias("result"),
        ),
    )
    kept = F.filter(raw, lambda s: F.length(s["result"]) > 0)
    return F.transform(
        kept,
        lambda s: F.struct(
            s["begin"].cast("int").alias("begin"),
            (s["begin"] + F.length(s["result"]) - 1).cast("int").alias("end"),
            s["result"].alias("result"),
        ),
    )


def _trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def _ltrim_ws(c: Column) -> Column:
    return F.ltrim(c, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return text.isNull() | (F.length(F.btrim(text, F.lit(WHITE_SPACE))) == 0)


def word_tokens(text: Column, require: str = "letter") -> Column:
    """Lower-cased token strings (no spans) of ``text``.

    ``require`` keeps only tokens holding a letter (``"letter"``), a letter or
    digit (``"alnum"``), only letters (``"letters_only"``), only ASCII letters
    (``"ascii_only"``) or everything (``"any"``).
    """
    toks = F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
    pattern = {
        "letter": r"\p{L}",
        "alnum": r"[\p{L}\p{N}]",
        "letters_only": r"^\p{L}+$",
        "ascii_only": r"^[A-Za-z]+$",
        "any": None,
    }[require]
    if pattern is not None:
        toks = F.filter(toks, lambda t: t.rlike(pattern))
    return F.transform(toks, F.lower)
