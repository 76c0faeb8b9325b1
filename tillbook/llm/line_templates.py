"""Remove lines whose template recurs across documents, such as "Posted by <*> on <*> in the news section".

Parsing follows the Drain log parser (He et al., 2017): a fixed-depth tree routes each line to a leaf by its token
count and leading tokens. Drain merges a leaf's lines sequentially. This module uses token frequencies instead, so the
result is order-independent and a large leaf can be split across tasks. Everything runs in Spark SQL.

Texts are never truncated, and duplicate rows get identical results. Extra columns are preserved unless an output
column of the same name overwrites them. Empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import (
    DOCUMENT_KEY,
    join_findings,
    materialize_lookup,
    apply_preserving_columns,
    with_struct_fields,
)
from tillbook.operators.relational import join_skewed
from tillbook.workspace import materialize_table

WILDCARD = "<*>"

# Token separators other than the space character.
_OTHER_WHITESPACE = "\t\v\f\r"
# Leaves with at most this many lines are processed in a single row to avoid a token shuffle. The result is the same.
_SMALL_LEAF_LINES = 32
_N_DOCUMENTS = "count(DISTINCT document.text_hash)"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for extracting line templates and detecting recurring ones.

    Tokens containing a digit, @ or :// are masked as variable up front. Within a leaf, a line's tokens are ranked by
    how many lines have them in the same position. The top `shared_percent`, including ties, are kept and the rest
    become wildcards. A template recurs if it appears in at least `min_documents` distinct texts. Exact duplicates
    count once, since document deduplication is responsible for removing them.

    Only short lines match by chance, so two distinct texts are enough for a template with at least `passage_tokens`
    fixed tokens, or for any line of that many tokens that appears verbatim in both.
    """

    leading_tokens: int = 2
    shared_percent: int = 70
    min_documents: int = 5
    passage_tokens: int = 13

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 1
            or not 0 < self.shared_percent <= 100
            or self.min_documents < 2
        ):
            raise ValueError(
                "needs a leading token, a percentage between 1 and 100, and at least two documents"
            )
        if self.passage_tokens < 1:
            raise ValueError("a passage needs a token")

    def quorum(self, n_tokens: str) -> str:
        """Return SQL for the minimum number of distinct texts that must share a template of `n_tokens` tokens."""
        return f"if({n_tokens} >= {self.passage_tokens}, 2, {self.min_documents})"


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return `document`, `line_no` (0-based), `template`, `n_documents` and `first_document` per recurring line."""
    lines = _explode_lines(docs, tree)
    leaves = lines.groupBy("leaf", "width").agg(
        *named(n_documents=_N_DOCUMENTS, small=f"count(*) <= {_SMALL_LEAF_LINES}")
    )
    frequent_leaves = leaves.filter(f"n_documents >= {tree.quorum('width')}").select(
        "leaf", "small"
    )
    masked_lines = derive_columns(
        lines.join(materialize_lookup(frequent_leaves), "leaf"),
        shape=_mask_variable_tokens("line"),
        line_id="xxhash64(line)",
    )
    # Fully masked lines, such as rows of numbers, would all match each other, so compare them unmasked.
    masked_lines = derive_columns(
        masked_lines, shape=f"if(trim(replace(shape, '{WILDCARD}')) = '', line, shape)"
    ).drop("line")
    candidates = materialize_table(
        derive_columns(masked_lines, shape_id="xxhash64(shape)")
    )
    templates = materialize_table(
        derive_columns(
            _build_templates(candidates, tree), template_id="xxhash64(template)"
        )
    )
    matched_lines = candidates.select(
        "document", "line_no", "line_id", "shape_id"
    ).join(templates, "shape_id")
    document_aggs = named(n_documents=_N_DOCUMENTS, first_document="min(document)")
    template_counts = matched_lines.groupBy("template_id", "n_fixed").agg(
        *document_aggs
    )
    recurring_templates = materialize_table(
        template_counts.filter(f"n_documents >= {tree.quorum('n_fixed')}").drop(
            "n_fixed"
        )
    )
    # A long line whose template is mostly wildcards still counts as recurring if it is duplicated verbatim.
    verbatim_candidates = matched_lines.filter(
        f"width >= {tree.passage_tokens} AND n_fixed < {tree.passage_tokens}"
    )
    verbatim_candidates = join_skewed(
        verbatim_candidates,
        recurring_templates.select("template_id"),
        ["template_id"],
        "anti",
    )
    duplicate_lines = (
        verbatim_candidates.groupBy("line_id")
        .agg(*document_aggs)
        .filter("n_documents >= 2")
    )
    recurring_lines = join_skewed(
        matched_lines, recurring_templates, ["template_id"]
    ).unionByName(join_skewed(verbatim_candidates, duplicate_lines, ["line_id"]))
    return recurring_lines.select(
        "document", "line_no", "template", "n_documents", "first_document"
    )


def remove_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove recurring lines from `text`, and add `n_lines` (the count before removal) and `n_dropped_lines`.

    Lines are split on line feeds. Blank and retained lines are unchanged. With `keep_first`, each template is kept
    in the document with the smallest ID, so one copy of a widely duplicated article remains. A null text stays null
    and has no lines; a text with every line removed becomes empty.
    """
    recurring_lines = find_recurring_lines(docs, tree)
    if keep_first:
        recurring_lines = recurring_lines.filter("document != first_document")
    # Until the text is rewritten, `n_dropped_lines` holds the line numbers to drop rather than their count.
    annotated_docs = join_findings(
        docs,
        recurring_lines.groupBy("document").agg(
            *named(n_dropped_lines="collect_set(line_no)")
        ),
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), n_dropped_lines), number -> lines[number])"
    result_expr = rf"""named_struct(
        'text', if(n_dropped_lines IS NULL, text, array_join({retained_lines_expr}, '\n')),
        'n_lines', bigint(if(text != '', size(lines), 0)),
        'n_dropped_lines', bigint(nvl(array_size(n_dropped_lines), 0)))"""
    return with_struct_fields(
        annotated_docs,
        F.expr(rf"transform(array(split(text, '\n')), lines -> {result_expr})[0]"),
    )


def drop_boilerplate(docs: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Keep each recurring template only in its first document, and drop documents that become blank as a result."""
    keep_condition = r"n_dropped_lines = 0 OR text RLIKE r'\S'"
    return apply_preserving_columns(
        docs,
        lambda df: remove_recurring_lines(df, tree, keep_first=True).filter(
            keep_condition
        ),
    )


def _explode_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line, with normalized whitespace, its token count (`width`) and its `leaf`."""
    lines = (
        docs.select("text", *named(document=DOCUMENT_KEY))
        .selectExpr("document", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .filter(f"trim(LEADING ' {_OTHER_WHITESPACE}' FROM line) != ''")
    )
    # Few lines have irregular whitespace, and substring checks find them much faster than a regex.
    needs_normalization = " OR ".join(
        f"contains(line, '{whitespace}')" for whitespace in ("  ", *_OTHER_WHITESPACE)
    )
    lines = derive_columns(
        lines,
        line=rf"trim(if({needs_normalization}, regexp_replace(line, r'\s+', ' '), line))",
    )
    lines = derive_columns(
        lines, width="octet_length(line) - octet_length(replace(line, ' ')) + 1"
    )
    prefix_expr = _mask_variable_tokens(
        f"substring_index(line, ' ', {tree.leading_tokens})"
    )
    return derive_columns(lines, leaf=f"xxhash64(width, {prefix_expr})")


def _mask_variable_tokens(tokens: str) -> str:
    return rf"regexp_replace({tokens}, r'(?<!\S)\S*?(?:[0-9@]|://)\S*', '{WILDCARD}')"


def _build_templates(candidates: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return `template`, `width` and `n_fixed` for each `shape_id` with enough common tokens to recur."""
    shapes = candidates.groupBy("shape_id", "shape", "leaf", "width", "small").count()
    common_tokens = _find_common_tokens_by_leaf(
        shapes.filter("small"), tree
    ).unionByName(_find_common_tokens_by_field(shapes.filter("NOT small"), tree))
    min_tokens_expr = f"int(({tree.shared_percent}L * width + 99) div 100)"
    ranked_tokens = derive_columns(
        common_tokens.filter(f"size(tokens) >= {min_tokens_expr}"),
        tokens="sort_array(tokens, false)",
    )
    top_tokens_expr = f"filter(tokens, token -> token.support >= tokens[{min_tokens_expr} - 1].support)"
    fixed_tokens = derive_columns(
        ranked_tokens,
        fixed=f"sort_array(transform({top_tokens_expr}, token -> struct(token.place, token.token)))",
    )
    gap_size_expr = "token.place - if(number = 0, 0, fixed[number - 1].place + 1)"
    body_expr = f"array_join(transform(fixed, (token, number) -> repeat('{WILDCARD} ', {gap_size_expr}) || token.token), ' ')"
    suffix_expr = f"repeat(' {WILDCARD}', width - 1 - element_at(fixed, -1).place)"
    n_fixed_expr = f"size(array_remove(fixed.token, '{WILDCARD}'))"
    return fixed_tokens.select(
        "shape_id",
        "width",
        *named(template=f"{body_expr} || {suffix_expr}", n_fixed=n_fixed_expr),
    )


def _find_common_tokens_by_field(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Find the common `tokens` per `shape_id`, with `support` and `place`, distributing each leaf across tasks."""
    tokens = shapes.selectExpr(
        "*", "posexplode(split(shape, ' ')) AS (place, token)"
    ).selectExpr(
        "shape_id",
        "width",
        "count",
        "place",
        "token",
        "xxhash64(leaf, place, token) AS field",
    )
    support_counts = tokens.groupBy("field", "width").agg(*named(support="sum(count)"))
    common_fields = support_counts.filter(f"support >= {tree.quorum('width')}").drop(
        "width"
    )
    return (
        join_skewed(tokens.drop("count"), common_fields, ["field"])
        .groupBy("shape_id", "width")
        .agg(*named(tokens="collect_list(struct(support, place, token))"))
    )


def _find_common_tokens_by_leaf(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute the same result as `_find_common_tokens_by_field` by collecting each leaf's shapes into one row."""
    leaves = shapes.groupBy("leaf", "width").agg(
        *named(own="collect_list(struct(shape_id, count, shape))")
    )
    peers_expr = "transform(own, one -> struct(one.shape_id, one.count, split(one.shape, ' ') AS tokens))"
    support_expr = "aggregate(peers, 0L, (votes, peer) -> if(peer.tokens[place] = token, votes + peer.count, votes))"
    tokens_expr = f"transform(one.tokens, (token, place) -> struct({support_expr} AS support, place AS place, token AS token))"
    common_tokens_expr = (
        f"filter({tokens_expr}, token -> token.support >= {tree.quorum('width')})"
    )
    result_expr = (
        f"transform(peers, one -> struct(one.shape_id, {common_tokens_expr} AS tokens))"
    )
    return leaves.selectExpr(
        "width", f"inline(transform(array({peers_expr}), peers -> {result_expr})[0])"
    )
