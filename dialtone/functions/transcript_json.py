"""Column expressions over speech-to-text result documents kept as JSON text.

A result document looks like::

    {"results": {
       "transcripts": [{"transcript": "..."}],
       "speaker_labels": {"segments": [{"speaker_label", "start_time", "end_time", "items": [...]}]},
       "items": [{"start_time", "end_time", "type", "alternatives": [{"confidence", "content"}]}]}}

Every leaf is a string. Documents are read with ``from_json`` and schemas that hold
only the fields used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_ITEM = T.StructType(
    [
        T.StructField("speaker_label", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]
)

SEGMENT = T.StructType(
    [
        T.StructField("speaker_label", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("items", T.ArrayType(SEGMENT_ITEM)),
    ]
)

SEGMENTS_DOC = T.StructType(
    [
        T.StructField(
            "results",
            T.StructType(
                [
                    T.StructField(
                        "speaker_labels",
                        T.StructType([T.StructField("segments", T.ArrayType(SEGMENT))]),
                    )
                ]
            ),
        )
    ]
)

WORD_ITEM = T.StructType(
    [
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField(
            "alternatives",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("confidence", T.StringType()),
                        T.StructField("content", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("type", T.StringType()),
    ]
)

ITEMS_DOC = T.StructType(
    [
        T.StructField(
            "results",
            T.StructType([T.StructField("items", T.ArrayType(WORD_ITEM))]),
        )
    ]
)


#: Strings of any length are read; the parser's own limit would turn long transcripts into NULL.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


_DOCUMENT = "struct<results:struct<transcripts:array<string>,items:array<string>,speaker_labels:struct<segments:array<string>>>>"


def parsed(json_text: Column | str) -> Column:
    """The parts of a document that ingestion needs, NULL when the text is not exactly one JSON object.

    ``results`` has the arrays ``transcripts``, ``items`` and ``speaker_labels.segments``
    with their elements as JSON text; ``stated`` is the text of ``results.transcripts``
    whatever its type. Absent, null and mistyped parts are NULL. Of a repeated key the
    last value counts, in any session.

    The parser ignores what follows a value. So the text is read once as the only element
    of an array and once as the only value of an object: no text after it fits into both.
    """
    c = F.col(json_text) if isinstance(json_text, str) else json_text
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{_DOCUMENT}>", ANY_LENGTH)
    held = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v struct<results:struct<transcripts:string>>", ANY_LENGTH)["v"]
    only = F.get(listed, F.lit(0))
    return F.when((F.array_size(listed) == 1) & only.isNotNull() & held.isNotNull(), F.struct(
        only["results"].alias("results"), held["results"]["transcripts"].alias("stated")))


def unusable_reason(doc: Column) -> Column:
    """``malformed``, ``empty_transcripts`` or NULL (usable) of a parsed document.

    ``results.transcripts`` may be absent or null, but otherwise must be a non-empty array.
    """
    filled = F.coalesce(F.array_size(doc["results"]["transcripts"]) > 0, F.lit(False))
    return F.when(doc.isNull(), F.lit("malformed")).when(doc["stated"].isNotNull() & ~filled, F.lit("empty_transcripts"))


def usable(doc: Column) -> Column:
    """True when a parsed document can be ingested."""
    return unusable_reason(doc).isNull()


def transcript_text(doc: Column) -> Column:
    """``results.transcripts[0].transcript``, or ``''`` when any step is absent or null."""
    first = F.get(doc["results"]["transcripts"], F.lit(0))
    return F.coalesce(F.from_json(first, "transcript string", ANY_LENGTH)["transcript"], F.lit(""))


def array_length(part: Column) -> Column:
    """Length of an array of a parsed document; 0 when absent, null or not an array."""
    return F.coalesce(F.array_size(part), F.lit(0)).cast("int")


def speaker_segments(json_text: Column | str) -> Column:
    """``results.speaker_labels.segments`` as ``array<segment>``; NULL when absent."""
    c = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.from_json(c, SEGMENTS_DOC, ANY_LENGTH).getField("results").getField("speaker_labels").getField(
        "segments"
    )


def word_items(json_text: Column | str) -> Column:
    """``results.items`` as an array of word and punctuation items; NULL when absent."""
    c = F.col(json_text) if isinstance(json_text, str) else json_text
    return F.from_json(c, ITEMS_DOC, ANY_LENGTH).getField("results").getField("items")


def seconds(text: Column) -> Column:
    """A time string read as seconds (double); NULL when it is not a plain decimal number."""
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), text.try_cast("double"))
