"""Boilerplate line removal with a log-template tree, using only built-in Spark functions.

Based on He, Zhu, Zheng and Lyu, "Drain: an online log parsing approach with fixed depth tree"
(ICWS 2017), with incremental merging replaced by counts so that the result is order-independent:

1. Tokens containing a digit, ``@`` or ``://`` are masked as ``<*>``, giving the line's *shape*.
2. The token count and the leading tokens determine a *leaf* of the tree.
3. For a line allowed ``k`` variable fields, the remaining tokens are split into ``k + 1``
   *branches*, so lines with the same template share at least one. Only lines on a frequent branch
   are parsed further.
4. Among those, shapes in a leaf that differ from a *centre* shape by at most ``k`` tokens are
   clustered into its *template*, whose document count covers all shapes in the cluster.

Every shape is a candidate centre, so if a template with ``k`` fields matches enough documents, all
its lines are found. A first pass against the most frequent shapes resolves large clusters in linear
time; only the unresolved shapes are compared with all their candidate neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.evaluation import evaluate_once
from thermoload.llm.corpus import (
    KEY,
    WORD_PATTERN,
    Columns,
    attach_results,
    fields,
    join_texts,
    select_keyed_texts,
    sanitized_text,
)
from thermoload.operators.joins import lookup_join, salted_join
from thermoload.runtime.scratch import (
    materialize,
    materialize_with_size,
    releasing_shuffles,
)

WILDCARD = "<*>"
VALUE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S++"
SHAPE_KEY = ["leaf", "shape"]
CENTRE_KEY = ["leaf", "centre"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Line parsing settings and the minimum document frequency for dropping a template."""

    min_documents: int = 5
    leading_tokens: int = 2
    # In addition to masked values, a line may have one variable field per this many tokens, and must
    # keep at least ``min_constants`` constant tokens.
    tokens_per_field: int = 3
    min_constants: int = 4

    def fields_allowed(self, token_count: Column) -> Column:
        """Return the maximum number of variable fields in a line of ``token_count`` tokens."""
        eligible_count = token_count - max(self.min_constants, self.leading_tokens)
        max_fields = F.least(
            F.floor(token_count / self.tokens_per_field).cast("int"), eligible_count
        )
        return F.greatest(max_fields, F.lit(0))

    def branches(self, leaf: Column, suffix: Column, num_parts: Column) -> Column:
        """Split the non-leading tokens evenly into ``num_parts`` segments and hash each one."""

        def segment_start(part: Column) -> Column:
            return F.call_function(
                "div", F.size(suffix).cast("bigint") * part, num_parts
            ).cast("int")

        def hash_segment(start: Column, part: Column) -> Column:
            return F.xxhash64(
                leaf, part, F.slice(suffix, start + 1, segment_start(part + 1) - start)
            )

        return F.transform(
            F.transform(F.sequence(F.lit(0), num_parts - 1), segment_start),
            hash_segment,
        )


def _mask_line(line: Column) -> Column:
    """Tokenize a line, masking value tokens unless the line contains only values."""
    masked = F.regexp_replace(line, VALUE_TOKEN_PATTERN, WILDCARD)
    has_values = line.rlike("[0-9@]") | line.contains("://")
    normalized = F.when(has_values & masked.rlike(r"[^\s<*>]"), masked).otherwise(line)
    return F.regexp_extract_all(normalized, F.lit(WORD_PATTERN), 0)


def _parse_lines(texts: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Compute the leaf, shape and branch hashes of each non-blank line."""
    tokens = F.col("tokens")
    leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, tree.leading_tokens))
    suffix = F.slice(tokens, tree.leading_tokens + 1, F.size(tokens))
    branches = tree.branches(F.col("leaf"), F.col("rest"), F.col("parts"))
    return (
        texts.select(*KEY, F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .select(
            *KEY, "number", evaluate_once(_mask_line(F.col("line"))).alias("tokens")
        )
        .filter(F.size(tokens) > 0)
        .select(*KEY, "number", leaf, F.xxhash64(tokens), suffix, F.size(tokens))
        .toDF(*KEY, "number", *SHAPE_KEY, "rest", "count")
        .withColumn("parts", evaluate_once(tree.fields_allowed(F.col("count")) + 1))
        .select(*KEY, "number", *SHAPE_KEY, branches.alias("branches"))
    )


def _filter_frequent_branches(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Keep lines on frequent branches and collect their line ``numbers`` per document and shape."""

    def filter_frequent(df: DataFrame, node_col: str) -> DataFrame:
        frequent_nodes = (
            df.groupBy(node_col).count().filter(F.col("count") >= tree.min_documents)
        )
        return lookup_join(df, frequent_nodes.select(node_col), [node_col], "left_semi")

    # A branch can't be more frequent than its leaf, so prune by leaf first to skip most lines.
    branches = filter_frequent(lines, "leaf").withColumn(
        "branch", F.explode("branches")
    )
    frequent_lines = filter_frequent(branches.drop("branches"), "branch")
    return frequent_lines.groupBy(*KEY, *SHAPE_KEY).agg(
        F.collect_set("number").alias("numbers")
    )


def _resolve_shape_tokens(
    occurrences: DataFrame, texts: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return each shape's ``tokens`` and up to ``tree.min_documents`` of its ``documents``."""
    rank = F.row_number().over(Window.partitionBy(*SHAPE_KEY).orderBy(*KEY))
    example = F.min(F.struct(*KEY, F.array_min("numbers").alias("number")))
    examples_by_doc = (
        occurrences.withColumn("rank", rank)
        .filter(F.col("rank") <= tree.min_documents)
        .groupBy(*SHAPE_KEY)
        .agg(
            F.collect_list(F.struct(*KEY)).alias("documents"), example.alias("example")
        )
        .groupBy(*(F.col("example")[name].alias(name) for name in KEY))
        .agg(
            F.collect_list(F.struct(*SHAPE_KEY, "documents", "example.number")).alias(
                "wanted"
            )
        )
    )
    lines = (
        join_texts(texts, examples_by_doc)
        .select(evaluate_once(F.split("text", "\n")).alias("lines"), "wanted")
        .selectExpr(
            "inline(transform(wanted, each -> struct(each, lines[each.number] AS line)))"
        )
        .select("each.*", "line")
    )
    return lines.distinct().select(
        *SHAPE_KEY, "documents", _mask_line(F.col("line")).alias("tokens")
    )


def _build_blocking_keys(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Build blocking keys (``cell``) from each shape's ``k + 1`` rarest (position, token) pairs.

    Shapes similar enough to be clustered share at least one key.
    """
    cells = shapes.select(
        *SHAPE_KEY, F.size("documents").alias("weight"), F.posexplode("tokens")
    )
    cells = cells.select(
        *SHAPE_KEY, "weight", F.xxhash64("leaf", "pos", "col").alias("cell")
    )
    shared_cells = (
        cells.groupBy("cell").agg(F.count("*").alias("support")).filter("support > 1")
    )
    cell_with_support = fields(
        support=F.coalesce("support", F.lit(1)), cell=F.col("cell")
    )
    rarest_cells = F.slice(
        F.sort_array(F.collect_list(cell_with_support)),
        1,
        tree.fields_allowed(F.count("*").cast("int")) + 1,
    )
    return (
        lookup_join(cells, shared_cells, ["cell"], "left")
        .groupBy(*SHAPE_KEY, "weight")
        .agg(rarest_cells.alias("rarest"))
        .select(*SHAPE_KEY, "weight", F.explode("rarest.cell").alias("cell"))
    )


@dataclass(frozen=True)
class _CandidateShapes:
    """Shapes on frequent branches, with their tokens (``spelled``) and blocking keys (``cells``)."""

    tree: TemplateTreeConfig
    spelled: DataFrame
    cells: DataFrame

    def around(self, centres: DataFrame) -> DataFrame:
        """Find all shapes matching each of ``centres``, a DataFrame of (leaf, shape) keys."""
        probes = self.cells.join(centres.toDF(*SHAPE_KEY), SHAPE_KEY, "left_semi")
        return self._merging(probes.select("cell", F.col("shape").alias("centre")))

    def around_leaders(self) -> DataFrame:
        """Find shapes matching the most frequent shape for any of their blocking keys."""
        top_shape = F.max(F.struct("weight", "shape"))["shape"]
        return self._merging(self.cells.groupBy("cell").agg(top_shape.alias("centre")))

    def _merging(self, probes: DataFrame) -> DataFrame:
        """Return matching (shape, ``centre``) pairs within a block and their ``variable`` positions."""
        candidate_pairs = (
            self.cells.join(probes, "cell").select(*SHAPE_KEY, "centre").distinct()
        )
        centres = self.spelled.select(*SHAPE_KEY, "tokens").toDF(*CENTRE_KEY, "wording")
        centre_tokens = F.col("wording")
        diff_positions = F.transform(
            "tokens", lambda token, i: F.when(token != centre_tokens[i], i)
        )
        return (
            salted_join(materialize(candidate_pairs), centres, CENTRE_KEY)
            .join(self.spelled, SHAPE_KEY)
            .withColumn("variable", evaluate_once(F.array_compact(diff_positions)))
            .filter(F.size("variable") <= self.tree.fields_allowed(F.size("tokens")))
            .select(*SHAPE_KEY, "centre", "documents", "variable")
        )


def _find_recurring_shapes(matches: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Assign each shape in a recurring template to the ``centre`` with the highest document support."""
    recurring = (
        matches.select(*CENTRE_KEY, F.inline("documents"))
        .groupBy(*CENTRE_KEY)
        .agg(F.count_distinct(*KEY).alias("proven"))
        .filter(F.col("proven") >= tree.min_documents)
    )
    top_centre = F.max(F.struct("proven", "centre"))["centre"]
    return (
        lookup_join(matches, recurring, CENTRE_KEY)
        .groupBy(*SHAPE_KEY)
        .agg(top_centre.alias("centre"))
    )


def _mine_templates(
    docs: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, _CandidateShapes, DataFrame]:
    """Return shape occurrences, candidate shapes, and the shapes belonging to recurring templates."""
    texts = select_keyed_texts(docs)
    with releasing_shuffles(docs.sparkSession):
        occurrences = materialize(
            _filter_frequent_branches(materialize(_parse_lines(texts, tree)), tree)
        )
        shape_tokens = materialize(_resolve_shape_tokens(occurrences, texts, tree))
        shapes = _CandidateShapes(
            tree, shape_tokens, materialize(_build_blocking_keys(shape_tokens, tree))
        )
        resolved = materialize(
            _find_recurring_shapes(materialize(shapes.around_leaders()), tree)
        )
        unresolved, num_unresolved = materialize_with_size(
            shape_tokens.select(*SHAPE_KEY).join(resolved, SHAPE_KEY, "left_anti")
        )
        if not num_unresolved:
            return occurrences, shapes, resolved
        # An unresolved shape may still be the centre of a recurring template, or a neighbour of one.
        neighbours = materialize(shapes.around(unresolved))
        second_hop = materialize(
            shapes.around(
                neighbours.select(*SHAPE_KEY).join(unresolved, SHAPE_KEY, "left_anti")
            )
        )
        newly_resolved = _find_recurring_shapes(
            neighbours.union(second_hop), tree
        ).join(unresolved, SHAPE_KEY, "left_semi")
        return occurrences, shapes, resolved.union(newly_resolved)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` drops, with its ``n_documents``."""
    occurrences, shapes, recurring = _mine_templates(docs, tree)
    matches = materialize(shapes.around(recurring.select(*CENTRE_KEY)))
    masked_tokens = F.transform(
        "tokens",
        lambda token, i: F.when(F.array_contains("variable", i), WILDCARD).otherwise(
            token
        ),
    )
    templates = (
        matches.select(*CENTRE_KEY, F.explode_outer("variable").alias("position"))
        .groupBy(*CENTRE_KEY)
        .agg(F.collect_set("position").alias("variable"))
        .join(shapes.spelled.withColumnRenamed("shape", "centre"), CENTRE_KEY)
        .select(*CENTRE_KEY, F.array_join(masked_tokens, " ").alias("template"))
    )
    shape_templates = (
        lookup_join(matches, templates, CENTRE_KEY)
        .select(*SHAPE_KEY, "template")
        .distinct()
    )
    doc_count = F.count_distinct(*KEY).alias("n_documents")
    return (
        lookup_join(occurrences, shape_templates, SHAPE_KEY)
        .groupBy("template")
        .agg(doc_count)
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Drop every line whose template occurs in at least ``tree.min_documents`` documents.

    Text is split on line feeds. Adds ``n_lines``, ``dropped_lines`` (zero-based line numbers) and
    ``kept_text`` (the remaining lines, unchanged).

    Blank lines are always kept. Null and empty texts have zero lines and an empty ``kept_text``.
    Rows with the same id and text count as one document, and a line counts once per document. Other
    columns pass through unless they share an output column's name, and empty input gives empty output.
    """
    occurrences, _, recurring = _mine_templates(docs, tree)
    dropped_lines = (
        lookup_join(occurrences, recurring.select(*SHAPE_KEY), SHAPE_KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("numbers"))).alias("numbers"))
    )

    def build_result(joined_cols: Columns) -> Column:
        dropped_indices = F.coalesce(
            joined_cols["numbers"], F.array().cast("array<int>")
        )

        def filter_lines(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
            )
            return fields(
                n_lines=F.when(F.col("text") != "", F.size(lines))
                .otherwise(0)
                .cast("bigint"),
                dropped_lines=dropped_indices,
                kept_text=F.array_join(
                    F.transform(kept_indices, lambda i: lines[i]), "\n"
                ),
            )

        # Bind the split result to a lambda argument so the text is split once, not once per line.
        return F.transform(F.array(F.split(sanitized_text(), "\n")), filter_lines)[0]

    return attach_results(docs, dropped_lines, build_result)
