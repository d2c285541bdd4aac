"""Detect license statements in documents using an ordered list of signature rules.

Text is normalised to lowercase words. A single Aho-Corasick pass prefilters the rules by keyword, so
only candidate patterns are evaluated. Detections contained in a longer match are suppressed, and any
remaining overlaps are resolved by highest priority. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptide.llm.batches import text, text_udf
from shoptide.llm.license_rules import RULES, Rule
from shoptide.llm.words import LETTERS_AND_DIGITS

_NORMALISATION_TABLE = bytes(
    byte if LETTERS_AND_DIGITS[byte] else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, detections array<struct<"
    "rule: int, label: string, priority: int, first_word: long, n_words: long, suppressed: boolean>>"
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row for licenses and return ``doc_id, n_words, detections``.

    Words are runs of ASCII letters, digits and non-ASCII characters. Detections are sorted by position.
    Each contains the ``rule`` index, the rule's ``label`` and ``priority``, the span (``first_word``,
    ``n_words``), and whether an overlapping detection ``suppressed`` it; ties go to the earlier rule.
    Null text has zero words. IDs may be null or duplicated, and other columns are ignored.
    """
    scan = text_udf(LicenseScanner(rules).scan_all, _SCAN_SCHEMA)(text().cast("binary"))
    return documents.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


@dataclass(slots=True)
class _Match:
    rule: int
    start: int
    stop: int
    suppressed: bool = False


class LicenseScanner:
    """Match text against compiled license rules using a keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rf" (?:{rule.pattern})(?= )") for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            self._keywords.add_word(
                rule.keyword, (*self._keywords.get(rule.keyword, ()), rule_id)
            )
        self._keywords.make_automaton()

    def scan_all(self, texts: pa.Array) -> list[tuple[int, list[tuple]]]:
        return [self.scan(data) for data in texts.to_pylist()]

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license detections for UTF-8 encoded text."""
        words = data.translate(_NORMALISATION_TABLE)
        while b"  " in words:
            words = words.replace(b"  ", b" ")
        normalised = f" {words.strip().decode(errors='replace')} "
        candidate_ids = {
            rule_id
            for _, rule_ids in self._keywords.iter(normalised)
            for rule_id in rule_ids
        }
        matches = [
            _Match(i, *match.span())
            for i in candidate_ids
            for match in self._patterns[i].finditer(normalised)
        ]
        matches.sort(key=lambda match: (match.start, -match.stop, match.rule))
        if len(matches) > 1:
            self._suppress(matches, len(normalised))

        detections, position, word_index = [], 0, 0
        for match in matches:
            word_index = word_index + normalised.count(" ", position, match.start)
            position = match.start
            rule = self._rules[match.rule]
            n_words = normalised.count(" ", match.start, match.stop)
            detections.append(
                (
                    match.rule,
                    rule.label,
                    rule.priority,
                    word_index,
                    n_words,
                    match.suppressed,
                )
            )
        return normalised.count(" ") - 1 if normalised != "  " else 0, detections

    def _suppress(self, matches: list[_Match], size: int) -> None:
        enclosing = matches[0]
        for match in matches:
            if match.stop > enclosing.stop:
                enclosing = match
            match.suppressed = (match.start, match.stop) != (
                enclosing.start,
                enclosing.stop,
            )
        covered = bytearray(size)
        for match in sorted(
            matches, key=lambda match: (-self._rules[match.rule].priority, match.rule)
        ):
            match.suppressed = match.suppressed or any(
                covered[match.start : match.stop]
            )
            if not match.suppressed:
                covered[match.start : match.stop] = b"\1" * (match.stop - match.start)
