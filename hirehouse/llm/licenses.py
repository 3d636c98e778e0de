"""License notice detection with prioritised regex rules.

A single Aho-Corasick pass finds the keywords in the normalised text, and only the rules for those
keywords run their regular expressions. Overlaps are then resolved by priority and length: a match
contained in one of equal or higher priority is suppressed, so "GNU Lesser General Public License"
does not also count as "General Public License".
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hirehouse.llm import documents
from hirehouse.llm.cluster import prepare_workers
from hirehouse.llm.license_rules import RULES, Priority, Rule

WORD_GAP_PATTERN = "(?:[^ ]+ ){0,8}?"
FINDINGS_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, score double,
    detections array<struct<label: string, start: long, end: long, priority: int>>
"""

# Lower-cases A to Z and replaces non-alphanumeric ASCII characters with spaces.
NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match spanning ``[start, end)``."""

    label: str
    start: int
    end: int
    priority: int


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan each row's full ``text`` for license notices, without a shuffle.

    ``phrases`` maps literal phrases to labels; their matches are always reported, regardless of
    overlaps. Words are runs of ASCII alphanumerics and non-ASCII characters, indexed from 0. The
    following columns are added, replacing any of the same name:

    - ``n_words``;
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of phrase matches, the
      word indices of the first and last match (null if none), and their sorted labels;
    - ``detections``: the unsuppressed rule matches, with spans as word indices;
    - ``labels``: the sorted labels of both phrase and rule matches;
    - ``score``: the highest priority found, scaled from 0 to 1.

    Null or empty text has no words, no labels and score 0. If matches tie on priority and span, the
    alphabetically first label is kept. Duplicate rows get identical results.
    """
    prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(phrases or {}, rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py() or b"") for text in texts], arrow_type
            )

    scanned = documents.nest_columns(
        docs, scan(F.col("text").cast("binary")).alias("found")
    )
    return documents.unnest_columns(
        scanned, **{name: F.col("found")[name] for name in result_schema.names}
    )


class LicenseScanner:
    """Matches text with a keyword automaton and compiled rules, one character per UTF-8 byte."""

    def __init__(self, phrases: Mapping[str, str], rules: Sequence[Rule]):
        self._phrases = {
            normalise(phrase.encode()): label for phrase, label in phrases.items()
        }
        self._rules = defaultdict(list)
        for rule in rules:
            self._rules[normalise(rule.keyword.encode())].append(
                (compile_rule(rule), rule)
            )
        self._keywords = ahocorasick.Automaton()
        for keyword in {*self._phrases, *self._rules}:
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def scan(self, raw_text: bytes) -> dict:
        """Return the findings for one text as a dict matching ``FINDINGS_SCHEMA``."""
        text = normalise(raw_text)
        hits = list(self._keywords.iter(text)) if len(self._keywords) else []
        phrase_matches = [
            (end - len(hit) + 2, hit) for end, hit in hits if hit in self._phrases
        ]
        detections = suppress_contained(
            Detection(rule.label, match.start() + 1, match.end() + 1, rule.priority)
            for keyword in {hit for _, hit in hits}
            for pattern, rule in self._rules.get(keyword, ())
            for match in pattern.finditer(text)
        )
        starts = [start for start, _ in phrase_matches]
        word_indices = _positions_to_word_indices(
            text, {*starts, *(pos for d in detections for pos in (d.start, d.end))}
        )
        base_labels = {self._phrases[phrase] for _, phrase in phrase_matches}
        priorities = [
            Priority.NAME if phrase_matches else 0,
            *(d.priority for d in detections),
        ]
        return {
            "n_words": text.count(" ") - 1,
            "n_base": len(phrase_matches),
            "first_word": word_indices[min(starts)] if starts else None,
            "last_word": word_indices[max(starts)] if starts else None,
            "base_labels": sorted(base_labels),
            "labels": sorted(base_labels | {d.label for d in detections}),
            "score": max(priorities) / 100,
            "detections": [
                d._replace(start=word_indices[d.start], end=word_indices[d.end])
                for d in detections
            ],
        }


def normalise(raw_text: bytes) -> str:
    """Return the text's ASCII-lower-cased words, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *raw_text.translate(NORMALISATION_TABLE).split(), b""]
    ).decode("latin-1")


def compile_rule(rule: Rule) -> re.Pattern:
    """Compile a rule to match whole words in normalised text, including the leading space."""
    pattern = rule.pattern.replace("... ", WORD_GAP_PATTERN).encode().decode("latin-1")
    return re.compile(f" (?:{pattern})(?= )", re.ASCII)


def suppress_contained(matches: Iterable[Detection]) -> list[Detection]:
    """Drop matches contained in one of equal or higher priority; return the rest in text order."""
    retained, end_by_priority = [], {}
    for match in sorted(matches, key=lambda m: (m.start, -m.end, -m.priority, m.label)):
        if not any(
            priority >= match.priority and end >= match.end
            for priority, end in end_by_priority.items()
        ):
            retained.append(match)
            end_by_priority[match.priority] = match.end
    return retained


def _positions_to_word_indices(text: str, positions: set[int]) -> dict[int, int]:
    """Map each position in normalised text to the index of the word that starts there."""
    word_indices, prev_position, n_spaces = {}, 0, 0
    for position in sorted(positions):
        n_spaces += text.count(" ", prev_position, position)
        word_indices[position], prev_position = n_spaces - 1, position
    return word_indices
