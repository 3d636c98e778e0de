"""Document fingerprints as Merkle trees over paragraphs and sections, in built-in functions only.

The leaves are the SHA-256 digests of a text's paragraphs, which are its lines. A section's digest
covers its leaves, and the root covers the sections. Equal roots mean equal texts. Where roots
differ, only the sections that differ are opened, and their leaves locate the edits.

A section ends after an empty line, or after a paragraph whose digest begins with one of
``SECTION_ENDS``. The cuts depend on content rather than position, so an inserted paragraph changes
one section and leaves the later ones as they were.

Each leaf also notes short hashes of its sentences. They play no part in equality, and only tell how
much of an edited paragraph is still there, which matters for texts with few line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirehouse.functions.columns import let, evaluate_once
from hirehouse.llm import documents
from hirehouse.llm.expressions import split_into_runs, total

# Two of the sixteen hex digits, for sections of eight paragraphs on average.
SECTION_BOUNDARY_PREFIXES = ("0", "1")
SENTENCE_SEPARATOR_PATTERN = " (?<=[.!?] )"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the ``merkle_tree`` of each whole ``text`` as ``tree``, and its root as ``fingerprint``.

    A null text counts as empty. Every row is returned, without a shuffle, and equal texts get equal
    fingerprints whatever their other columns hold. Columns with the two names are replaced.
    """
    planted = documents.nest_columns(
        docs, evaluate_once(merkle_tree(F.col("text"))).alias("tree")
    )
    return documents.unnest_columns(
        planted, fingerprint=F.col("tree.root"), tree=F.col("tree")
    )


def merkle_tree(text: Column) -> Column:
    """``struct<root, size, sections: array<struct<digest, paragraphs>>>`` for a text.

    A paragraph is ``struct<digest, number, size, sentences>``, numbered from 0. Sizes are bytes,
    counting one separator each. Every level is hashed under its own prefix, so no text can pose as
    a node.
    """
    leaves = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda paragraph, number: F.struct(
            _hash_content("paragraph", paragraph).alias("digest"),
            number.alias("number"),
            _content_size(paragraph),
            F.transform(
                F.split(paragraph, SENTENCE_SEPARATOR_PATTERN), _build_sentence_node
            ).alias("sentences"),
        ),
    )
    sections = F.transform(
        split_into_runs(leaves, lambda previous, _: _is_section_boundary(previous)),
        lambda run: F.struct(
            _hash_children("section", run).alias("digest"), run.alias("paragraphs")
        ),
    )
    return let(
        sections,
        lambda built: F.struct(
            _hash_children("root", built).alias("root"),
            total(_flatten_leaves(built)["size"]).alias("size"),
            built.alias("sections"),
        ),
    )


def compare_trees(old: Column, new: Column) -> Column:
    """``struct<equal, likeness, removed, added>`` for two columns that hold trees.

    ``removed`` and ``added`` are the ascending numbers of the paragraphs of ``old`` and of ``new``
    that have no partner in the other. A paragraph that occurs several times needs as many partners.
    ``likeness`` is the share of both texts' bytes in sentences that have one, from 0 to 1.
    Paragraphs that only moved make the trees unequal, but are no edit.
    """

    def summary(edits: Column) -> Column:
        edited = let(
            _find_unmatched_nodes(
                *(F.flatten(edits[side]["sentences"]) for side in ("old", "new"))
            ),
            lambda lone: total(lone["old"]["size"]) + total(lone["new"]["size"]),
        )
        return F.struct(
            F.lit(False).alias("equal"),
            (1 - edited / (old["size"] + new["size"])).alias("likeness"),
            F.sort_array(edits["old"]["number"]).alias("removed"),
            F.sort_array(edits["new"]["number"]).alias("added"),
        )

    nothing = F.array().cast("array<int>")
    same = F.struct(
        F.lit(True).alias("equal"),
        F.lit(1.0).alias("likeness"),
        nothing.alias("removed"),
        nothing.alias("added"),
    )
    paragraphs = let(
        _find_unmatched_nodes(old["sections"], new["sections"]),
        lambda branches: _find_unmatched_nodes(
            _flatten_leaves(branches["old"]), _flatten_leaves(branches["new"])
        ),
    )
    return F.when(old["root"] == new["root"], same).otherwise(let(paragraphs, summary))


def _find_unmatched_nodes(old: Column, new: Column) -> Column:
    """``struct<old, new>``: the nodes of each array that are left when equal digests pair off.

    Sorting brings equal digests together, which avoids searching one array for each node.
    """

    def tagged(nodes: Column, is_new: bool) -> Column:
        return F.transform(
            nodes,
            lambda node: F.struct(
                node["digest"].alias("digest"),
                F.lit(is_new).alias("is_new"),
                node.alias("node"),
            ),
        )

    def surplus(run: Column) -> Column:
        def beyond_pairs(n_new: Column) -> Column:
            n_old = F.size(run) - n_new
            paired = F.when(n_old > n_new, n_new).otherwise(2 * n_old)
            return F.slice(run, paired + 1, F.abs(n_old - n_new))

        return let(F.size(F.filter(run, lambda entry: entry["is_new"])), beyond_pairs)

    ordered = F.sort_array(F.concat(tagged(old, False), tagged(new, True)))
    by_digest = split_into_runs(
        ordered, lambda previous, entry: previous["digest"] != entry["digest"]
    )
    return let(
        F.flatten(F.transform(by_digest, surplus)),
        lambda left: F.struct(
            F.filter(left, lambda entry: ~entry["is_new"])["node"].alias("old"),
            F.filter(left, lambda entry: entry["is_new"])["node"].alias("new"),
        ),
    )


def _build_sentence_node(content: Column) -> Column:
    return F.struct(F.xxhash64(content).alias("digest"), _content_size(content))


def _content_size(content: Column) -> Column:
    return (F.octet_length(content) + 1).alias("size")


def _is_section_boundary(leaf: Column) -> Column:
    return (leaf["size"] == 1) | F.substring(leaf["digest"], 1, 1).isin(
        *SECTION_BOUNDARY_PREFIXES
    )


def _flatten_leaves(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def _hash_children(level: str, children: Column) -> Column:
    return _hash_content(level, F.array_join(children["digest"], ""))


def _hash_content(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)
