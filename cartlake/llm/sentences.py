"""Split texts into sentences, represented as sets of words with simple obfuscation removed."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.blocks import (
    Words,
    to_list_array,
    segment_offsets,
    segment_ids,
    segment_positions,
    reduce_segments,
    find_run_starts,
)

_MAX_WORDS = 24
_MIN_SPELLED_OUT_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Distinct words per sentence, stored as a flat array of ``codes`` indexing into ``words``."""

    words: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Sentences":
        """Select the sentences at ``indices`` and drop unused words from the vocabulary."""
        sizes = self.sizes[indices]
        positions = np.repeat(
            segment_offsets(self.sizes)[indices], sizes
        ) + segment_positions(sizes)
        used_codes, codes = np.unique(self.codes[positions], return_inverse=True)
        return Sentences(self.words.take(used_codes), codes, sizes)

    def batches(self, batch_size: int) -> Iterator["Sentences"]:
        """Yield batches of at most ``batch_size`` sentences."""
        for start in range(0, len(self.sizes), batch_size):
            yield self.take(np.arange(start, min(start + batch_size, len(self.sizes))))

    def reduce(self, operation: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate per-word values into one value per sentence."""
        return reduce_segments(operation, word_values[self.codes], self.sizes)


@dataclass(frozen=True)
class Lexicon:
    """Target ``words`` to rejoin when split, and their substrings that are ``ordinary`` words.

    Two or three ordinary words can form a target word by coincidence, so they are not merged.
    """

    words: tuple[str, ...] = ()
    ordinary: tuple[str, ...] = ()

    @classmethod
    def of(cls, words: pa.Array, ordinary: pa.Array) -> "Lexicon":
        """Build a lexicon, keeping only ordinary words that are substrings of one of ``words``."""
        targets = tuple(words.to_pylist())
        joined_targets = " ".join(targets)
        return cls(
            targets,
            tuple(word for word in ordinary.to_pylist() if word in joined_targets),
        )


def split_sentences(
    texts: pa.Array, lexicon: Lexicon = Lexicon()
) -> tuple[Sentences, np.ndarray]:
    """Return the sentences of all texts and the sentence count per text.

    Words are lowercased and stripped of non-letters. Spelled-out words (``w o r d s``) and split
    ``lexicon`` words (``pie ces``) are then merged. Sentences are split only after merging: at a
    line break, after a word ending in a period, or after 24 words.
    """
    lines = pc.split_pattern(texts, "\n")
    tokens = Words.of(lines.flatten())
    tokens_per_text = reduce_segments(
        np.add, tokens.per_text, pc.list_value_length(lines).to_numpy()
    )
    words, codes, word_starts = _merge_word_fragments(
        Words(_strip_non_letters(tokens.distinct), tokens.codes, tokens_per_text),
        lexicon,
    )
    words_per_text = np.diff(
        np.searchsorted(word_starts, segment_offsets(tokens_per_text))
    )

    ends_with_period = pc.ends_with(tokens.distinct, ".").to_numpy(zero_copy_only=False)
    is_start = (
        (segment_positions(tokens.per_text) == 0)
        | np.roll(ends_with_period[tokens.codes], 1)
    )[word_starts]
    is_start = (
        segment_positions(np.diff(np.flatnonzero(is_start), append=len(is_start)))
        % _MAX_WORDS
        == 0
    )
    sentence_ids = np.cumsum(is_start) - 1

    pairs = np.sort(sentence_ids << 32 | codes)
    pairs = pairs[find_run_starts(pairs)]
    sentences = Sentences(
        words, (pairs & 0xFFFFFFFF).astype(np.int32), np.bincount(pairs >> 32)
    )
    return sentences, reduce_segments(np.add, is_start.astype(np.int64), words_per_text)


def _strip_non_letters(words: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(words)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(lowercased, has_non_letters, cleaned)


def _merge_word_fragments(
    tokens: Words, lexicon: Lexicon
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge fragments and return the vocabulary, word codes and each word's first token index."""
    lengths = pc.utf8_length(tokens.distinct).to_numpy()[tokens.codes]
    # Tokens with no letters, such as a lone dash, do not interrupt a word.
    positions = np.flatnonzero(lengths)
    text_ids = segment_ids(
        np.diff(np.searchsorted(positions, segment_offsets(tokens.per_text)))
    )
    is_word_start = np.ones(len(lengths) + 1, bool)
    # Apply lexicon matches last so they are separated from adjacent single letters.
    for first, last in (
        _find_spelled_out_spans(lengths[positions] == 1, text_ids),
        _find_split_word_spans(
            tokens.distinct, tokens.codes[positions], text_ids, lexicon
        ),
    ):
        starts = positions[first]
        gaps = positions[last] - positions[first]
        is_word_start[starts] = is_word_start[starts + gaps + 1] = True
        is_word_start[np.repeat(starts + 1, gaps) + segment_positions(gaps)] = False

    offsets = np.flatnonzero(is_word_start)
    word_starts = offsets[:-1]
    sizes = np.diff(offsets)
    to_merge = np.flatnonzero(sizes > 1)
    fragment_indices = np.repeat(
        word_starts[to_merge], sizes[to_merge]
    ) + segment_positions(sizes[to_merge])
    fragments = to_list_array(
        tokens.distinct.take(tokens.codes[fragment_indices]), sizes[to_merge]
    )
    codes = tokens.codes[word_starts]
    codes[to_merge] = len(tokens.distinct) + np.arange(len(to_merge))

    encoded = pa.concat_arrays(
        [tokens.distinct, pc.binary_join(fragments, "")]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[codes], word_starts


def _find_spelled_out_spans(
    is_single_letter: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token indices of sufficiently long single-letter runs in a text."""
    starts = find_run_starts(is_single_letter, text_ids)
    sizes = np.diff(starts, append=len(is_single_letter))
    is_spelled_out = is_single_letter[starts] & (sizes >= _MIN_SPELLED_OUT_LETTERS)
    return starts[is_spelled_out], (starts + sizes - 1)[is_spelled_out]


def _find_split_word_spans(
    vocab: pa.Array, codes: np.ndarray, text_ids: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last indices of adjacent tokens in a text that form a lexicon word."""
    prefix_set = {word[:n] for word in lexicon.words for n in range(1, len(word))}
    targets = pa.array(lexicon.words, vocab.type)
    prefixes = pa.array(prefix_set, vocab.type)
    first = last = np.flatnonzero(_is_in(vocab, prefixes)[codes])
    candidates = vocab.take(codes[first])
    spans = [(first[:0], last[:0])]
    while len(first):
        next_indices = np.minimum(last + 1, len(codes) - 1)
        same_text = (next_indices > last) & (text_ids[next_indices] == text_ids[first])
        candidates = pc.binary_join_element_wise(
            candidates, vocab.take(codes[next_indices]), ""
        )
        is_match = same_text & _is_in(candidates, targets)
        is_prefix = same_text & _is_in(candidates, prefixes)
        spans.append((first[is_match], next_indices[is_match]))
        first = first[is_prefix]
        last = next_indices[is_prefix]
        candidates = candidates.filter(is_prefix)
    first, last = np.concatenate(spans, axis=1)
    sizes = last - first + 1
    fragments = vocab.take(codes[np.repeat(first, sizes) + segment_positions(sizes)])
    is_ordinary = _is_in(fragments, pa.array(lexicon.ordinary, vocab.type))
    is_false_positive = reduce_segments(np.logical_and, is_ordinary, sizes) & (
        sizes < _MIN_SPELLED_OUT_LETTERS
    )
    return first[~is_false_positive], last[~is_false_positive]


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)
