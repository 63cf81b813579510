"""Language identification with span labels for mixed-language text.

A word's script restricts its candidate languages to those written in that script. Naive Bayes over
hashed character n-grams scores the word in each candidate. Viterbi decoding of those scores, with a
penalty for every language switch, then segments the text into spans.
"""

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays
from settlewatch.llm.joins import pack_rows, unpack_rows
from settlewatch.llm.tasks import total_counts, sanitise_text, with_computed_columns
from settlewatch.sources.scratch import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 20.0
# A model takes half a megabyte per language, and every task gets a copy.
MAX_LANGUAGES = 512

# Unicode ranges containing each script's letters. A mixed-script word takes whichever script is listed last.
SCRIPTS = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

_NO_LETTER, _OTHER_SCRIPT, _FIRST_SCRIPT = range(3)
# Minimum fraction of a language's words in a script for the language to count as written in it.
_SCRIPT_SHARE = 0.01
_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the cross-language mean in each n-gram probability.
_SMOOTHING = 0.01
# Chunk size budget: bytes of text times the number of languages scored.
_CHUNK_SCORES = 1 << 24

_COLUMNS = "lang_pred string, score double, letters long, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-odds per n-gram bucket and a mask (0 or -inf) per script, with one column per language."""

    languages: list[str]
    ngram_scores: np.ndarray
    script_scores: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping null labels. With no labelled rows, the only language is ``und``."""
    labelled = docs.filter(F.col("lang").isNotNull())
    counts = materialize(
        total_counts(
            labelled,
            "lang string, slot long",
            _count_features,
            sanitise_text(),
            sanitise_text("lang"),
        )
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")

    language_idx = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("short")
    cells = counts.select(
        F.col("slot").cast("int"), language_idx, F.col("count").cast("float")
    ).toArrow()
    table = np.zeros(
        (_BUCKETS + _FIRST_SCRIPT + len(SCRIPTS), len(languages)), np.float32
    )
    table[cells[0].to_numpy(), cells[1].to_numpy()] = cells[2].to_numpy()
    table[[0, _BUCKETS + _NO_LETTER]] = 0
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=0), 1) for part in np.split(table, [_BUCKETS])
    )

    mean_probs = ngram_probs.mean(axis=1, keepdims=True)
    odds = np.divide(
        ngram_probs, mean_probs, out=np.ones_like(ngram_probs), where=mean_probs > 0
    )
    uses_script = script_probs >= _SCRIPT_SHARE
    is_candidate = uses_script | ~uses_script.any(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log((1 - _SMOOTHING) * odds + _SMOOTHING),
        np.where(is_candidate, 0, -np.inf),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``letters`` (the letter count) and ``spans``, computed from the text alone.

    Spans cover the text as zero-based, end-exclusive code point ranges. ``lang_pred`` is the language
    whose spans contain the most letters, with ties broken by name. ``score`` is its fraction of the
    letters times the probability that those words are in that language. Text that is null or has
    no letters gets ``und``, score 0 and no spans. If no language uses a word's script, every
    language is a candidate.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        _COLUMNS,
        lambda texts: _identify(texts, broadcast_model.value, switch_penalty),
        sanitise_text(),
        chunk_bytes=_CHUNK_SCORES // max(len(model.languages), 6),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that contain letters and score at least ``min_score``, optionally restricted to ``languages``."""
    filtered = with_language(pack_rows(docs, "text"), model).filter(
        (F.col("letters") > 0) & (F.col("score") >= min_score)
    )
    return unpack_rows(
        filtered
        if languages is None
        else filtered.filter(F.col("lang_pred").isin(list(languages)))
    )


def viterbi_paths(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language index on the Viterbi path of its text. ``scores`` has one row per word."""
    path_scores = _path_scores(scores, offsets, penalty)
    non_empty = np.diff(offsets) > 0
    first = offsets[:-1][non_empty]
    last = offsets[1:][non_empty] - 1
    is_span_start = np.roll(
        path_scores < path_scores.max(axis=1, keepdims=True) - penalty, 1, axis=0
    )
    is_span_start[first] = True
    span_start = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32)[:, None]
    )

    start_labels = np.full(len(scores), -1)
    while len(last):
        language = path_scores[last].argmax(axis=1)
        start = span_start[last, language]
        start_labels[start] = language
        first, last = first[start > first], start[start > first] - 1
    return start_labels[start_labels >= 0][np.cumsum(start_labels >= 0) - 1]


def _path_scores(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the score of the best path ending at each word in each language.

    To vectorise each step across texts, words are ordered by position, longest text first.
    """
    positions = arrays.positions_in_row(offsets)
    length_rank = np.argsort(np.argsort(-np.diff(offsets)))
    step_offsets = arrays.lengths_to_offsets(np.bincount(positions))
    slots = step_offsets[positions] + length_rank[arrays.row_indices(offsets)]
    path_scores = np.empty_like(scores)
    path_scores[slots] = scores
    for (prev_start, start), (_, end) in pairwise(pairwise(step_offsets.tolist())):
        prev_scores = path_scores[prev_start : prev_start + end - start]
        path_scores[start:end] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores, axis=1, keepdims=True) - penalty
        )
    return path_scores[slots]


def _identify(texts: pa.Array, model: LanguageModel, penalty: float) -> list:
    words, offsets = arrays.split_words(texts)
    vocabulary, inverse = arrays.distinct(words)
    ngrams, ngram_offsets, scripts, letter_counts = _extract_word_features(vocabulary)
    log_odds = (
        arrays.row_sums(
            sum(model.ngram_scores.take(buckets, axis=0) for buckets in ngrams),
            ngram_offsets,
        )
        / _ORDERS
    )
    word_scores = (log_odds + model.script_scores[scripts]).take(inverse, axis=0)
    path = viterbi_paths(word_scores, offsets, penalty)
    text_idx = arrays.row_indices(offsets)

    rows = np.arange(len(texts))
    num_languages = len(model.languages)
    letters_by_lang = np.bincount(
        text_idx * num_languages + path,
        letter_counts[inverse],
        len(texts) * num_languages,
    ).reshape(-1, num_languages)
    predicted = letters_by_lang.argmax(axis=1)
    total_letters = letters_by_lang.sum(axis=1).astype(np.int64)
    word_scores[path != predicted[text_idx]] = 0
    logits = arrays.row_sums(word_scores, offsets)
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = (
        letters_by_lang[rows, predicted]
        / np.maximum(total_letters, 1)
        * odds[rows, predicted]
        / odds.sum(axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    start_word_idx = np.flatnonzero(
        (np.diff(text_idx * num_languages + path, prepend=-1) != 0)
        & (total_letters[text_idx] > 0)
    )
    spans = _spans(
        texts,
        start_word_idx,
        text_idx[start_word_idx],
        labels.take(path[start_word_idx]),
    )
    return [
        labels.take(np.where(total_letters > 0, predicted, num_languages)),
        confidence,
        total_letters,
        spans,
    ]


def _spans(
    texts: pa.Array,
    start_word_idx: np.ndarray,
    text_idx: np.ndarray,
    languages: pa.Array,
) -> pa.Array:
    """Build the spans of each text from the index of each span's first word."""
    data, offsets = arrays.to_bytes(texts)
    is_space = arrays.byte_lookup_table(arrays.WHITE_SPACE)[data]
    after_space = np.concatenate([[True], is_space])
    after_space[offsets] = True
    is_first_span = np.diff(text_idx, prepend=-1) != 0
    start = np.where(
        is_first_span,
        offsets[text_idx],
        np.flatnonzero(after_space[:-1] & ~is_space)[start_word_idx],
    )
    end = np.where(
        np.roll(is_first_span, -1), offsets[text_idx + 1], np.roll(start, -1)
    )
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_pos - np.searchsorted(continuations, byte_pos)
        for byte_pos in (offsets[text_idx], start, end)
    )
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, languages], ["start", "end", "lang"]
    )
    return arrays.to_lists(
        spans, arrays.lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _count_features(texts: pa.Array, languages: pa.Array) -> Iterator[pa.Table]:
    """Count n-gram buckets and scripts per language. Script slots follow the n-gram slots."""
    for language in languages.unique():
        vocabulary, counts = (
            arrays.split_words(texts.filter(pc.equal(languages, language)))[0]
            .value_counts()
            .flatten()
        )
        ngrams, offsets, scripts, _ = _extract_word_features(vocabulary)
        weights = np.repeat(counts.to_numpy().astype(np.float64), np.diff(offsets))
        ngram_counts = sum(
            np.bincount(buckets, weights, _BUCKETS) for buckets in ngrams
        )
        totals = np.concatenate(
            [ngram_counts, np.bincount(scripts, counts.to_numpy())]
        ).astype(np.int64)
        slots = np.flatnonzero(totals)
        yield pa.table(
            {
                "lang": pa.repeat(language.as_py(), len(slots)),
                "slot": slots,
                "count": totals[slots],
            }
        )


def _extract_word_features(
    words: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram buckets for each order, their offsets, and each word's script and letter count.

    Non-letters are treated as spaces. Truncated n-grams and those with no letters go to bucket 0.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        str(arrays.to_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    scripts = _script_of_code_points()[code_points]
    code_points = np.where(scripts == _NO_LETTER, 0, code_points).astype(np.int64)
    positions = arrays.positions_in_row(offsets)
    ngrams, hashes = [], np.zeros_like(code_points)
    for order in range(_ORDERS):
        hashes = np.roll(hashes, 1) * sys.maxunicode + code_points
        ngrams.append(
            arrays.hash_to_buckets(hashes * _ORDERS + order, _BUCKET_BITS)
            * ((positions >= order) & (hashes != 0))
        )
    return (
        ngrams,
        offsets,
        np.maximum.reduceat(scripts, offsets[:-1]),
        arrays.row_sums(code_points != 0, offsets),
    )


@cache
def _script_of_code_points() -> np.ndarray:
    scripts = np.full(sys.maxunicode + 1, _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), _FIRST_SCRIPT):
        for low, high in blocks:
            scripts[low : high + 1] = script_id
    scripts[~np.char.isalpha(np.arange(len(scripts), dtype=np.uint32).view("U1"))] = (
        _NO_LETTER
    )
    return scripts
