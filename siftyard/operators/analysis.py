"""Analyzers that convert text into searchable terms.

An analyzer applies character filters, a tokenizer and token filters, in exactly the order given.
Token positions start at 0. A dropped token leaves a gap, and synonyms share a position.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    flatten,
    from_json,
    lit,
    lower,
    sequence,
    struct,
    transform,
    upper,
    when,
)

from siftyard.functions.columns import find_indexes, let
from siftyard.functions.predicates import any_of
from siftyard.functions.stemming import porter_stem, stem_root
from siftyard.functions.text import fold_accents, split_words, strip_html
from siftyard.sources.files import read_settings_file

# The short English stop word list commonly used by search engines.
ENGLISH_STOP_WORDS = """
    a an and are as at be but by for if in into is it no not of on or such that the their then
    there these they this to was will with
""".split()

TermPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class TokenFilter:
    """Rewrites a term to another, to an array of terms if it ``expands``, or null if it ``drops``.

    ``origins`` maps prefixes of the query terms to the prefixes an input term must have to be
    rewritten to them. This lets a search skip most tokens without running the filter.
    """

    rewrite: Callable[[Column], Column]
    expands: bool = False
    drops: bool = False
    origins: Callable[[set[str]], set[str]] | None = None


LOWERCASE = TokenFilter(lower)
UPPERCASE = TokenFilter(upper)
FOLD_ACCENTS = TokenFilter(fold_accents)
STEM = TokenFilter(porter_stem, origins=lambda prefixes: set(map(stem_root, prefixes)))


def stop_words(words: Iterable[str] = ENGLISH_STOP_WORDS) -> TokenFilter:
    """Build a filter that drops the given terms. It is case-sensitive, so filter order matters."""
    stop_list = list(words)
    return TokenFilter(
        lambda term: when(~term.isin(stop_list), term), drops=True, origins=set
    )


def language_stop_words(language: str) -> TokenFilter:
    """Build a filter that drops Spark's default stop words for a language such as "danish"."""
    return stop_words(StopWordsRemover.loadDefaultStopWords(language))


def synonyms(rules: Iterable[str]) -> TokenFilter:
    """Build a filter that applies synonym rules once, to whole terms.

    ``a, b => c, d`` replaces each term on the left with all terms on the right, and ``a, b``
    expands either term to both. Blank lines and lines that start with ``#`` are skipped.
    """
    synonym_map: dict[str, list[str]] = {}
    for rule in map(str.strip, rules):
        if rule and not rule.startswith("#"):
            sides = [
                [term.strip() for term in side.split(",")] for side in rule.split("=>")
            ]
            if len(sides) > 2 or any(
                len(term.split()) != 1 for side in sides for term in side
            ):
                raise ValueError(f"not a rule between single words: {rule!r}")
            for term in sides[0]:
                synonym_map[term] = list(
                    dict.fromkeys([*synonym_map.get(term, []), *sides[-1]])
                )

    def rewrite(term: Column) -> Column:
        replacements = from_json(
            lit(json.dumps(synonym_map)), "map<string, array<string>>"
        )
        # Map lookups are linear scans, so first rule out terms without synonyms using a hash set.
        return when(term.isin(list(synonym_map)), replacements[term]).otherwise(
            array(term)
        )

    def get_input_prefixes(prefixes: set[str]) -> set[str]:
        output_prefixes = tuple(prefixes)
        return prefixes | {
            old
            for old in synonym_map
            if any(new.startswith(output_prefixes) for new in synonym_map[old])
        }

    return TokenFilter(rewrite, expands=True, origins=get_input_prefixes)


def synonyms_from_file(spark: SparkSession, path: str) -> TokenFilter:
    """Build a ``synonyms`` filter from a text file with one rule per line."""
    return synonyms(read_settings_file(spark, path).splitlines())


@dataclass(frozen=True, eq=False)
class Analyzer:
    """A chain of text analysis steps. The default splits text into words and lowercases them."""

    token_filters: Sequence[TokenFilter] = (LOWERCASE,)
    char_filters: Sequence[Callable[[Column], Column]] = ()
    tokenizer: Callable[[Column], Column] = split_words

    def tokens(self, text: Column) -> Column:
        """Apply the character filters and tokenize the text, without running token filters."""
        for char_filter in self.char_filters:
            text = char_filter(text)
        return self.tokenizer(text)

    def terms(self, tokens: Column) -> Column:
        """Return the terms produced by a token array, in order and deduplicated per token."""
        if self._expands:
            return flatten(transform(tokens, lambda token: self._terms_of(token)))
        return array_compact(self._filtered(tokens))

    def occurrences(self, tokens: Column) -> Column:
        """Return a ``(term, pos)`` struct for each of the ``terms``."""
        if self._expands:
            return flatten(
                transform(tokens, lambda token, pos: self._placed(token, pos))
            )
        return F.filter(
            transform(self._filtered(tokens), _occurrence_struct), _has_term
        )

    def placed_terms(self, tokens: Column) -> Column:
        """Return ``occurrences`` as parallel ``term`` and ``pos`` arrays.

        These are cheaper to build, but may include positions without a term.
        """
        if self._expands:
            return let(
                self.occurrences(tokens),
                lambda entries: _occurrence_struct(entries.term, entries.pos),
            )
        return let(
            self._filtered(tokens),
            lambda terms: _occurrence_struct(
                terms, sequence(lit(0), array_size(terms))
            ),
        )

    def occurrences_of(self, tokens: Column, query_terms: Collection[str]) -> Column:
        """Return the ``occurrences`` of a few query terms, much faster than computing them all."""
        pre_analyzer, is_candidate, post_analyzer = self._split(query_terms)

        def analyze_candidates(terms: Column) -> Column:
            positions = find_indexes(terms, is_candidate)
            if not post_analyzer.token_filters:
                positions = when(
                    arrays_overlap(terms, lit(list(query_terms))), positions
                )
            return flatten(
                transform(positions, lambda pos: post_analyzer._placed(terms[pos], pos))
            )

        candidates = let(pre_analyzer._filtered(tokens), analyze_candidates)
        return F.filter(
            coalesce(candidates, array()),
            lambda occurrence: occurrence.term.isin(*query_terms),
        )

    def length(self, tokens: Column) -> Column:
        """Count the tokens that produce a term. Tokens must be non-null; synonyms add no length."""
        filters = list(self.token_filters)
        while filters and not filters[-1].drops:
            filters.pop()
        if not filters:
            return array_size(tokens)
        partial_analyzer = Analyzer(filters)
        if partial_analyzer._expands:
            return array_size(array_distinct(partial_analyzer.occurrences(tokens).pos))
        return array_size(partial_analyzer.terms(tokens))

    @property
    def _expands(self) -> bool:
        return any(token_filter.expands for token_filter in self.token_filters)

    def _split(
        self, query_terms: Collection[str]
    ) -> tuple["Analyzer", TermPredicate, "Analyzer"]:
        """Split the filter chain around a cheap candidate predicate.

        Return the analyzer to run on all tokens, the predicate on its output, and the analyzer to
        run only on the candidates that pass.
        """
        filters, prefixes = list(self.token_filters), set(query_terms)
        while filters and filters[-1].origins:
            prefixes = filters.pop().origins(prefixes)
        pre_analyzer = Analyzer(filters)
        post_analyzer = Analyzer(self.token_filters[len(filters) :])
        if pre_analyzer._expands:
            return Analyzer([]), lambda token: token.isNotNull(), self
        if not post_analyzer.token_filters:
            return pre_analyzer, lambda term: term.isin(*query_terms), post_analyzer
        return (
            pre_analyzer,
            lambda term: any_of(*map(term.startswith, sorted(prefixes))),
            post_analyzer,
        )

    def _placed(self, token: Column, pos: Column) -> Column:
        return transform(
            self._terms_of(token), lambda term: _occurrence_struct(term, pos)
        )

    def _terms_of(self, token: Column) -> Column:
        if not self.token_filters:
            return array(token)
        return array_distinct(array_compact(self._filtered(array(token))))

    def _filtered(self, terms: Column) -> Column:
        for token_filter in self.token_filters:
            terms = transform(terms, token_filter.rewrite)
            terms = flatten(terms) if token_filter.expands else terms
        return terms


STANDARD = Analyzer()
# Emits the whole value as a single, unchanged term.
KEYWORD = Analyzer(
    token_filters=(), tokenizer=lambda text: when(text.isNotNull(), array(text))
)


@dataclass(frozen=True)
class AnalyzerSettings:
    """Analyzer configuration as plain values, from the command line or a settings file.

    The stop list is ``stop_words`` if given, falling back to ``stop_language`` and then to English.
    """

    steps: Sequence[
        Literal["lowercase", "uppercase", "stop", "fold", "synonyms", "stem"]
    ]
    strip_html: bool = False
    stop_words: Sequence[str] = ()
    stop_language: str | None = None
    synonyms_file: str | None = None

    def build(self, spark: SparkSession) -> Analyzer:
        """Build the analyzer, loading its stop words and synonyms."""
        filters = {
            "lowercase": LOWERCASE,
            "uppercase": UPPERCASE,
            "fold": FOLD_ACCENTS,
            "stem": STEM,
        }
        if self.stop_language and not self.stop_words:
            filters["stop"] = language_stop_words(self.stop_language)
        else:
            filters["stop"] = stop_words(self.stop_words or ENGLISH_STOP_WORDS)
        if self.synonyms_file:
            filters["synonyms"] = synonyms_from_file(spark, self.synonyms_file)
        if unknown_steps := [step for step in self.steps if step not in filters]:
            raise ValueError(
                f"the step {unknown_steps[0]!r} is unknown or lacks its file"
            )
        return Analyzer(
            [filters[step] for step in self.steps], [strip_html] * self.strip_html
        )


def _occurrence_struct(term: Column, pos: Column) -> Column:
    return struct(term.alias("term"), pos.alias("pos"))


def _has_term(occurrence: Column) -> Column:
    return occurrence.term.isNotNull()
