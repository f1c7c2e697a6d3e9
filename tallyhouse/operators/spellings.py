"""Fuzzy name matching: cluster spelling variants and typos without pairwise comparison."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.scratch import materialize

_NO_DELETION = 0
_SHORT_FORM_LENGTH = 64


def normalize_name(name: Column) -> Column:
    """Remove spaces and fold case by applying the simple uppercase, then lowercase, mapping to each code point."""
    exceptions = _case_folding_exceptions()
    return F.lower(
        F.translate(name, "".join(exceptions) + " ", "".join(exceptions.values()))
    )


@cache
def _case_folding_exceptions() -> dict[str, str]:
    """Return mappings for letters that lowercasing alone does not normalize, such as final sigma and dotless i."""
    uppercase = {
        letter: letter.upper()
        for letter in map(chr, range(0x10000))
        if len(letter.upper()) == 1
    }
    exceptions = {
        letter: upper.lower()
        for letter, upper in uppercase.items()
        if upper.lower() != letter.lower()
    }
    # Lowercasing is context-sensitive for the capital sigma, and expands the dotted I to two code points.
    return {**exceptions, "Σ": "σ", "İ": "i"}


def _deletion_variant() -> Column:
    """Return ``form`` with the code point at ``position`` deleted."""
    return F.expr("concat(left(form, position - 1), substr(form, position + 1))")


def _candidate_edit_positions(forms: DataFrame) -> DataFrame:
    """Return each normalized form with position 0 and every ``position`` where one edit could match another form.

    Building a deletion variant is linear in the form's length, so trying every position of a long form would be
    quadratic. Long forms are instead split into segments of about sqrt(length) code points. A segment is a
    candidate only if the text outside it matches another form of the same length or one code point shorter.
    """
    segments = (
        forms.selectExpr(
            "node", "form", "explode(array(length(form), length(form) + 1)) AS n"
        )
        .filter(F.col("n") > _SHORT_FORM_LENGTH)
        .selectExpr("*", "explode(sequence(1, n, int(sqrt(n)))) AS first")
        .selectExpr("*", "least(first + int(sqrt(n)) - 1, n) AS last")
        .selectExpr(
            "if(n = length(form), node, null) AS node",
            "first",
            "last",
            "xxhash64(n, first, left(form, first - 1), right(form, n - last)) AS outside",
        )
    )
    shared_hashes = segments.groupBy("outside").count().filter(F.col("count") > 1)
    candidate_segments = segments.join(shared_hashes, "outside", "semi").join(
        forms.filter(F.length("form") > _SHORT_FORM_LENGTH), "node"
    )
    last_position = F.when(
        F.length("form") <= _SHORT_FORM_LENGTH, F.length("form")
    ).otherwise(_NO_DELETION)
    return (
        forms.select(
            "node",
            "form",
            F.lit(_NO_DELETION).alias("first"),
            last_position.alias("last"),
        )
        .unionByName(candidate_segments.drop("outside"))
        .select(
            "node", "form", F.explode(F.sequence("first", "last")).alias("position")
        )
    )


def find_single_edit_edges(forms: DataFrame) -> DataFrame:
    """Return edges ``a``, ``b`` between the ``node`` ids of ``form`` values at edit distance 1.

    Each form is indexed by itself and by each of its single-code-point deletion variants. Among forms that share
    a variant, those with the same deletion position differ by a substitution, and the form equal to the variant
    differs from the others by an insertion. Each set is linked as a star, which gives the same connected
    components as all pairs with a linear number of edges. No variant can become a hot key: it has at most one
    form per position and letter of the alphabet.

    The only large shuffle carries hashes of the variants. Variants with matching hashes are then compared as strings.
    """
    hash_window = Window.partitionBy("hash")
    candidates = (
        _candidate_edit_positions(forms)
        .select("node", "position", F.xxhash64(_deletion_variant()).alias("hash"))
        .withColumn(
            "shared", F.min("node").over(hash_window) < F.max("node").over(hash_window)
        )
        .filter("shared")
        .join(forms, "node")
        .select("node", "position", _deletion_variant().alias("remainder"))
    )
    exact_match_node = F.min(F.when(F.col("position") == _NO_DELETION, F.col("node")))
    hub_node = F.coalesce(
        exact_match_node.over(Window.partitionBy("remainder")),
        F.min("node").over(Window.partitionBy("remainder", "position")),
    )
    return candidates.select(F.col("node").alias("a"), hub_node.alias("b")).filter(
        F.col("a") != F.col("b")
    )


def with_spelling_group(names: DataFrame, column: str) -> DataFrame:
    """Add ``spelling_group``, an id shared by names whose normalized forms are connected by single edits."""
    names = materialize(names.withColumn("form", normalize_name(F.col(column))))
    # Sort so that node ids stay the same across task retries.
    forms = names.select("form").distinct().sortWithinPartitions("form")
    forms = materialize(forms.withColumn("node", F.monotonically_increasing_id()))
    groups = forms.join(
        connected_components(find_single_edit_edges(forms)), "node", "left"
    ).select("form", F.coalesce("component", "node").alias("spelling_group"))
    return names.join(groups, "form").drop("form")
