"""Helpers for redacting and formatting the text spans found by a scan."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.columns import batch_udf, sanitized_text


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])


def redact_spans(spans: Column) -> Column:
    """Return the ``text`` column with each span replaced by its kind, e.g. ``[EMAIL]``, merging overlapping spans."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> dict:
        return {
            "text": list(map(_redact_text, texts.to_pylist(), span_lists.to_pylist()))
        }

    has_spans = F.size(spans) > 0
    redacted = batch_udf(redact_batch, "text string")(
        F.when(has_spans, sanitized_text()).otherwise(""), spans
    )
    return F.when(has_spans, redacted["text"]).otherwise(F.col("text"))
