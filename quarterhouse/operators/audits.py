"""Audits of document structure: data that flattening would pad, truncate, drop or fail on."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterhouse import settings
from quarterhouse.functions import document_parts as parts
from quarterhouse.functions.addresses import build_object_key, build_page_url
from quarterhouse.functions.json_paths import walk_texts
from quarterhouse.functions.numbers import to_flag
from quarterhouse.functions.periods import is_fiscal_label, month_start
from quarterhouse.functions.variants import has_long_key_sql
from quarterhouse.layout import PRELIMINARY_FLAGS_KEY, PERIOD_LABELS_KEY, QUARTERLY
from quarterhouse.operators import versions
from quarterhouse.operators.documents import (
    explode_frequencies,
    explode_series,
    parse_documents,
)
from quarterhouse.operators.observations import with_period
from quarterhouse.sources.scratch import checkpoint
from quarterhouse.tasks import map_batches

# Statement documents are nested five levels deep.
_INLINE_DEPTH = 6


def load_violations(
    documents: DataFrame,
    max_label: int = settings.MAX_LABEL_LENGTH,
    max_cell: int = settings.MAX_CELL_LENGTH,
) -> DataFrame:
    """Return every label, flag and cell that a database with strict column types would reject."""
    frequency_rows = explode_frequencies(
        parse_documents(documents),
        labels=parts.labels,
        flags=parts.flag_texts,
        sections=parts.sections,
    )
    axis_sql = f"map('{PERIOD_LABELS_KEY}', labels, '{PRELIMINARY_FLAGS_KEY}', flags)"
    candidates = (
        explode_series(_with_axis_section(frequency_rows, axis_sql))
        .selectExpr("*", "posexplode(series) AS (idx, bad_text)")
        .filter("idx < array_size(labels) AND bad_text IS NOT NULL")
        .filter(f"section = '' OR length(bad_text) > {max_cell}")
    )
    is_label = F.expr(f"section = '' AND metric = '{PERIOD_LABELS_KEY}'")
    is_flag = F.expr(f"section = '' AND metric = '{PRELIMINARY_FLAGS_KEY}'")
    is_quarterly = F.col("frequency") == QUARTERLY
    checks = {
        "label_too_long": is_label & (F.length("bad_text") > max_label),
        "label_not_date": is_label & is_quarterly & ~is_fiscal_label("bad_text"),
        "bad_flag": is_flag & F.isnull(to_flag("bad_text")),
        "value_too_long": F.col("section") != "",
    }
    problems = F.array(*[F.when(failed, problem) for problem, failed in checks.items()])
    return (
        candidates.withColumn("problem", F.explode(problems))
        .filter("problem IS NOT NULL")
        .withColumnRenamed("metric", "field")
        .select("ticker", "frequency", "idx", "section", "field", "problem", "bad_text")
    )


def find_violations_by_stage(
    observations: DataFrame,
    pre_fetch: DataFrame,
    post_fetch: DataFrame,
    url_template: str = settings.PAGE_URL_TEMPLATE,
    document_folder: str = settings.DOCUMENT_FOLDER,
) -> DataFrame:
    """Summarize what would fail each stage of a strict nightly run, by ticker, problem and source.

    The scrape reads the month labels of ``observations``. The work list reads the store's
    quarterly labels before the fetch, and the build reads the whole store after it. ``pre_fetch``
    and ``post_fetch`` are the ``load_violations`` results for those two snapshots.
    """

    def summarize_stage(stage: str, violations: DataFrame, source: Column) -> DataFrame:
        summary = violations.groupBy(
            F.lit(stage).alias("stage"), "ticker", "problem"
        ).agg(F.count("*").alias("violations"), F.min("bad_text").alias("min_text"))
        return summary.withColumn("source", source)

    invalid_labels = (
        with_period(observations)
        .filter("date_label IS NOT NULL AND period IS NULL")
        .selectExpr("ticker", "'label_not_date' AS problem", "date_label AS bad_text")
    )
    object_key = build_object_key("ticker", document_folder)
    return (
        summarize_stage(
            "scrape", invalid_labels, build_page_url("ticker", url_template)
        )
        .union(
            summarize_stage(
                "work_list", pre_fetch.filter("problem = 'label_not_date'"), object_key
            )
        )
        .union(summarize_stage("build", post_fetch, object_key))
    )


def misaligned_series(documents: DataFrame) -> DataFrame:
    """Return the flags and series that are not arrays of the same length as the labels."""
    frequency_rows = explode_frequencies(
        parse_documents(documents, read_figures=False),
        label_count=lambda frequency: parts.get_array_length(
            frequency, PERIOD_LABELS_KEY
        ),
        flags=lambda frequency: parts.get_array(
            frequency, PRELIMINARY_FLAGS_KEY, as_type=parts.LENGTH_ONLY_TYPE
        ),
        sections=parts.section_shapes,
    ).filter("label_count IS NOT NULL")
    problem_sql = """
        CASE WHEN series IS NULL THEN 'not_array'
             WHEN array_size(series) < label_count THEN 'short'
             ELSE 'long' END AS problem
    """
    return (
        explode_series(
            _with_axis_section(frequency_rows, f"map('{PRELIMINARY_FLAGS_KEY}', flags)")
        )
        .filter("NOT array_size(series) <=> label_count")
        .selectExpr(
            "ticker",
            "frequency",
            "section",
            "metric AS field",
            problem_sql,
            "label_count",
            "array_size(series) AS element_count",
        )
    )


def detect_key_drift(responses: DataFrame) -> DataFrame:
    """Count responses per month and quarterly key, and flag keys that appear or disappear."""
    parsed = parse_documents(
        versions.get_successful_responses(responses), read_figures=False
    )
    key_lists = (
        "map_entries(transform_values(sections, (name, metrics) -> map_keys(metrics)))"
    )
    # Responses share a few layouts, so pre-aggregate by layout before exploding the keys.
    layouts = (
        explode_frequencies(
            parsed,
            [QUARTERLY],
            sections=partial(parts.sections, series_type="struct<>"),
        )
        .groupBy(
            month_start("fetched_at").alias("fetch_month"),
            F.expr(key_lists).alias("layout"),
        )
        .agg(F.count_distinct("response_id").alias("documents"))
    )
    # A null key represents the section itself.
    counts = checkpoint(
        layouts.selectExpr(
            "fetch_month", "documents", "inline(layout) AS (section, keys)"
        )
        .withColumn("metric", F.expr("explode(concat(keys, array(NULL)))"))
        .groupBy("section", "metric", "fetch_month")
        .agg(F.sum("documents").alias("documents"))
    )
    section_counts = counts.filter("metric IS NULL").selectExpr(
        "section", "fetch_month", "documents AS section_documents"
    )
    keys = counts.filter("metric IS NOT NULL").select("section", "metric").distinct()
    previous_count = F.lag("key_documents").over(
        Window.partitionBy("section", "metric").orderBy("fetch_month")
    )
    drift = (
        F.when((previous_count == 0) & (F.col("key_documents") > 0), "appeared")
        .when((previous_count > 0) & (F.col("key_documents") == 0), "vanished")
        .otherwise("none")
    )
    # Safe to broadcast: six rows per calendar month, regardless of the number of responses.
    return (
        keys.join(F.broadcast(section_counts), "section")
        .join(counts, ["section", "metric", "fetch_month"], "left")
        .withColumn("key_documents", F.zeroifnull("documents"))
        .withColumn("drift", drift)
        .drop("documents")
    )


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count documents per JSON path and value type, traversing nested objects.

    The levels expected in statement documents are traversed in Spark SQL. Deeper objects and
    documents with a key too long for Spark are rare, and fall back to traversing the JSON text.
    """
    has_long_key = has_long_key_sql("body")
    nodes = (
        parse_documents(documents, read_figures=False)
        .filter(F.isnotnull(parts.DOCUMENT_COLUMN))
        .withColumn("text", F.expr(f"if({has_long_key}, body, NULL)"))
        .selectExpr(
            "ticker",
            "text",
            "'' AS json_path",
            "0 AS depth",
            f"if(text IS NULL, {parts.DOCUMENT_COLUMN}, NULL) AS node",
            "string(NULL) AS kind",
        )
    )
    for _ in range(_INLINE_DEPTH):
        nodes = _expand_nodes(nodes)
    group_keys = ["json_path", "kind", "depth"]
    # Unvisited nodes have their JSON text and a null kind.
    groups = checkpoint(
        nodes.groupBy(*group_keys, F.expr("coalesce(text, to_json(node)) AS text")).agg(
            F.expr("count(*) AS documents"), F.expr("min(ticker) AS first_ticker")
        )
    )
    inline_paths = groups.filter("kind IS NOT NULL").drop("text")
    fallback_paths = map_batches(
        groups.filter("kind IS NULL"), walk_texts, inline_paths.schema
    )
    return (
        inline_paths.union(fallback_paths)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(documents) AS documents"),
            F.expr("min(first_ticker) AS first_ticker"),
        )
    )


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Resolve each node's ``kind`` and add object members as child nodes with a null ``kind``."""
    kind_sql = """
        CASE WHEN node IS NULL THEN kind
             WHEN members IS NOT NULL THEN 'object'
             WHEN try_cast(node AS array<struct<>>) IS NOT NULL THEN 'array'
             ELSE decode(schema_of_variant(node),
                         'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'number') END
    """
    # The null entry represents the node itself.
    entries_sql = "concat(array(NULL), coalesce(map_entries(members), array()))"
    path_segment_sql = "'/' || replace(replace(key, '~', '~0'), '/', '~1')"
    return (
        nodes.selectExpr(
            "*", "explode(array(try_cast(node AS map<string,variant>))) AS members"
        )
        .selectExpr("*", f"inline({entries_sql})")
        .selectExpr(
            "ticker",
            "text",
            f"if(key IS NULL, json_path, json_path || {path_segment_sql}) AS json_path",
            "depth + int(key IS NOT NULL) AS depth",
            "value AS node",
            f"if(key IS NULL, {kind_sql}, NULL) AS kind",
        )
    )


def _with_axis_section(df: DataFrame, axis_sql: str) -> DataFrame:
    """Add axis arrays to ``sections`` under an empty key so they are validated like any series."""
    return df.withColumn(
        "sections", F.expr(f"map_concat(map('', {axis_sql}), sections)")
    )
