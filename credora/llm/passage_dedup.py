"""Remove passages of words that already occurred earlier in the corpus.

Of the half-length windows inside a full one a single pick is compared, chosen
by its content, so equal passages always meet. Only where picks are shared is the
text around them compared at the full length (see ``repeats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credora.llm import repeats
from credora.llm.suffix_dedup import remove_earlier
from credora.llm.tables import read


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """Cut every word covered by a window of ``words`` words that starts earlier.

    Words are separated by ASCII white space and compared unchanged. Earlier
    means a smaller ``doc_id`` or an earlier start in the same text; windows are
    judged on the input. Returns ``doc_id, tag, n_units, n_removed, n_spans,
    kept_sha256, kept`` with kept words joined by one space, one row per input
    row. Null and blank texts have no words; repeated rows are handled as in
    ``remove_repeated_bytes``.
    """
    return remove_earlier(docs, repeats.Units(window=words, pick=max(1, words // 2), words=True))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 20-word repeats are gone."""
    result = remove_repeated_passages(read(spark, folder, "documents"))
    return result.select("doc_id", result["n_units"].alias("n_words"), "n_removed", "kept_sha256", "n_spans")
