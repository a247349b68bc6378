"""Boilerplate removal: drop lines that occur on many distinct sites."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    countDistinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
)

from trailset.llm.frames import document_key, salted_join, join_document_results
from trailset.llm.lines import (
    build_line_profiles,
    group_lines_by_document,
    explode_lines,
    remove_lines,
)
from trailset.sources.scratch import stage

# Skip the exact count only if the HyperLogLog estimate is this many standard errors from the threshold.
STANDARD_ERRORS = 7


def remove_cross_site_lines(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 10,
    mirror_percent: int = 100,
    drop_copies: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``clean_text`` to ``docs``: the text without lines that occur on at least ``min_sites`` sites.

    Each task estimates the distinct sites per line hash with a HyperLogLog sketch of ``2 ** sketch_bits`` registers,
    and the aggregation merges the sketches, so a line on a billion pages costs one sketch per task. Exact counts are
    computed only for lines whose estimate is near the threshold. ``n_removed_lines`` and ``n_removed_words`` report
    how much was removed.

    Every occurrence is removed, so by default an article syndicated to ``min_sites`` sites is emptied on all of them.
    Lower ``mirror_percent`` to preserve such articles for downstream deduplication. A document with more than that
    percentage of its words in cross-site lines is flagged as a mirror, and a line is removed only if it reaches
    ``min_sites`` excluding mirrors. A mirror thus keeps its article but loses a footer shared with non-mirrors.

    That percentage alone cannot distinguish a duplicate from a short page with a long notice. To resolve this, pass
    the downstream deduplication function as ``drop_copies``. It receives the candidate mirrors with non-mirror
    boilerplate removed and must preserve their columns. The documents it retains count towards site totals again.

    Line matching ignores case and whitespace; blank lines are always kept. Duplicates within a site count once, and
    all null sites count as one site. Null and empty texts are unchanged, and duplicate rows are preserved. Other
    columns pass through unless they share a name with an output column. Empty input produces empty output.
    """
    if min_sites < 1 or not 0 <= mirror_percent <= 100:
        raise ValueError(
            "min_sites must be at least 1, and mirror_percent from 0 to 100"
        )

    def find_boilerplate(lines: DataFrame) -> DataFrame:
        return salted_join(
            lines,
            _find_cross_site_lines(lines, min_sites, sketch_bits),
            "line",
            col("serial"),
            "semi",
        )

    def find_boilerplate_ignoring_mirrors(lines: DataFrame) -> DataFrame:
        return find_boilerplate(
            lines.withColumn("site", when(~col("mirror"), col("site")))
        )

    def build_outputs(result: Column) -> dict[str, Column]:
        return {
            "clean_text": remove_lines(col("text"), result["numbers"]),
            "n_removed_lines": coalesce(array_size(result["numbers"]), lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": coalesce(result["words"], lit(0)),
        }

    boilerplate = find_boilerplate(
        explode_lines(build_line_profiles(docs, site, fold_digits=False))
    )
    if mirror_percent < 100:
        marked_lines = _mark_mirrors(boilerplate, mirror_percent)
        boilerplate = find_boilerplate_ignoring_mirrors(marked_lines)
        if drop_copies is not None and not marked_lines.filter("mirror").isEmpty():
            originals = drop_copies(
                _extract_mirror_texts(docs, site, marked_lines, boilerplate)
            )
            boilerplate = find_boilerplate_ignoring_mirrors(
                _unmark_originals(marked_lines, originals)
            )

    return join_document_results(
        docs, document_key(site), group_lines_by_document(boilerplate), build_outputs
    )


def _mark_mirrors(cross_site_lines: DataFrame, mirror_percent: int) -> DataFrame:
    """Stage the lines with a ``mirror`` flag, set where they exceed ``mirror_percent`` of their document's words."""
    shared_words = F.sum("words").over(Window.partitionBy("serial"))
    within_threshold = 100 * shared_words <= mirror_percent * col("text_words")
    return stage(
        cross_site_lines.withColumn("mirror", ~within_threshold), "widespread-lines"
    )


def _extract_mirror_texts(
    docs: DataFrame, site: str, marked_lines: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    """Return a staged ``(document, doc_id, text)`` table of mirrors with their ``boilerplate`` lines removed."""
    keyed_docs = docs.select(document_key(site).alias("document"), "doc_id", "text")
    removals = group_lines_by_document(boilerplate.filter("mirror"))
    removals = stage(
        marked_lines.filter("mirror")
        .select("document")
        .distinct()
        .join(removals, "document", "left"),
        "mirror-cuts",
    )
    text = remove_lines(col("text"), col("numbers")).alias("text")
    return stage(
        keyed_docs.join(removals, "document").select("document", "doc_id", text),
        "mirrors",
    )


def _unmark_originals(marked_lines: DataFrame, originals: DataFrame) -> DataFrame:
    """Clear the ``mirror`` flag for every ``document`` in ``originals`` and stage the result."""
    joined = marked_lines.join(
        originals.select("document", lit(True).alias("original")).distinct(),
        "document",
        "left",
    )
    return stage(
        joined.withColumn("mirror", col("mirror") & isnull("original")).drop(
            "original"
        ),
        "copied-lines",
    )


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``(line, occurrences)`` for lines on at least ``min_sites`` sites. A null ``site`` is not counted."""
    error_factor = 1 + STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = math.floor(min_sites / error_factor)
    upper_bound = math.ceil(min_sites * error_factor)

    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line").agg(
        estimate.alias("sites"), count("*").alias("occurrences")
    )
    candidates = stage(approx_counts.filter(col("sites") >= lower_bound), "line-spread")

    borderline = salted_join(
        lines,
        candidates.filter(col("sites") <= upper_bound),
        "line",
        col("serial"),
        "semi",
    )
    exact_counts = borderline.groupBy("line").agg(
        countDistinct("site").alias("sites"), count("*").alias("occurrences")
    )
    cross_site_lines = candidates.filter(col("sites") > upper_bound).union(
        exact_counts.filter(col("sites") >= min_sites)
    )
    return stage(cross_site_lines.drop("sites"), "boilerplate")
