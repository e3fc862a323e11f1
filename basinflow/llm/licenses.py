"""License detection: MinHash LSH over sliding windows finds candidate templates, and shingle containment verifies them.

A license is a small part of a document, so whole-document similarity would be too low to detect it. Templates are
bucketed into levels by length. At level l, a text is split into windows of 2 ** (l + 1) shingles with 50% overlap, so
any passage of up to 2 ** l shingles is fully contained in one window. This gives a lower bound on the Jaccard
similarity of a matching window, which determines the number of bands.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer
from pyspark.sql.pandas.types import from_arrow_type

from basinflow.llm.arrays import GOLDEN_RATIO_64, KeySet, run_ids, run_positions, mix64
from basinflow.llm.license_templates import TAG, TEMPLATES, LicenseTemplate
from basinflow.llm.text import CHUNK_BYTES, Characters, Tokens, map_texts, chunk_pieces

# Each band is two 32-bit MinHash values, reinterpreted as one 64-bit key.
ROWS_PER_BAND = 2

# Compute band signatures in batches of about this many keys so they fit in the CPU cache.
_KEYS_AT_ONCE, _MIN_BANDS_AT_ONCE = 2**16, 16
_WORD_BATCH_SIZE = 2**14
# Number of characters to read past a passage to check that its last word really ends a name or version.
_LOOK_AHEAD = 12
_NEXT_WORD = r"(?:[\W_]*+[^\W_]++)"
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "passage": pa.string(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Find license passages in (`doc_id`, `text`) rows, in a single pass without a shuffle.

    A passage matches if it contains at least `min_containment` of a template's word shingles and all of its required
    (`deciding`) phrases, ignoring case and punctuation. A passage no longer than the template plus the allowed number
    of missing shingles is retrieved with probability at least `recall`. For verbatim passages, the miss rate is 1,000
    times lower.

    Returns one row per match, with `doc_id`, `license`, `kind`, `containment`, `start`, `end` (0-based code point
    offsets, end exclusive) and `passage`. Among overlapping matches, the one with the highest score is kept: shared
    shingles minus any shingles beyond the template's length. Ties are broken by highest containment, shortest
    passage, earliest start, then license name.

    Null texts, empty texts and empty input produce no rows. Long texts are scanned in full, duplicate rows each
    produce their own matches, null ids are passed through, and other columns are ignored.
    """
    index = TemplateIndex(templates, shingle_words, min_containment, recall)
    matches = map_texts(
        "text", index.scan, from_arrow_type(_MATCHES_TYPE).simpleString()
    )
    # An inner explode would add a filter on the array, causing every text to be scanned twice.
    return docs.select("doc_id", inline_outer(matches)).where("containment IS NOT NULL")


def min_bands_for_recall(similarity: float, recall: float) -> int:
    """Return the minimum number of bands for sets with this Jaccard similarity to collide with probability `recall`."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**ROWS_PER_BAND)))


class TemplateIndex:
    """An LSH index that maps band keys to license templates at each level."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        shingle_words: int,
        min_containment: float,
        recall: float,
    ) -> None:
        if not (0 < min_containment <= 1 and 0 < recall < 1):
            raise ValueError("min_containment and recall must lie between 0 and 1")
        self.templates = list(templates)
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        self.bands: dict[int, int] = {}
        self._deciding = [
            [_phrase_pattern(phrase, tmpl.kind) for phrase in tmpl.deciding]
            for tmpl in self.templates
        ]
        self._shingles = []
        self._lengths = []
        hashes = []
        levels = []
        for template in templates:
            characters = Characters([template.text.encode()])
            words = Tokens(characters)
            shingles = self._spelt_shingles(characters, words, 0, len(words.starts))
            if not shingles:
                raise ValueError(
                    f"A template of {template.license} has fewer than {shingle_words} words"
                )
            n_distinct = len(set(shingles))
            min_shared = math.ceil(min_containment * n_distinct - 1e-9)
            level = (len(shingles) + n_distinct - min_shared - 1).bit_length()
            fuzzy_bands = min_bands_for_recall(
                min_shared / (2 ** (level + 1) + n_distinct - min_shared), recall
            )
            exact_bands = min_bands_for_recall(
                n_distinct / 2 ** (level + 1), 1 - (1 - recall) / 1000
            )
            self.bands[level] = max(self.bands.get(level, 0), fuzzy_bands, exact_bands)
            self._shingles.append(set(shingles))
            self._lengths.append(len(shingles))
            hashes.append(self._hashed_shingles(words)[0])
            levels.append(level)

        self._known = KeySet(
            np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        )
        n_hashes = ROWS_PER_BAND * max(self.bands.values(), default=0)
        self._multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self._postings = {level: defaultdict(list) for level in self.bands}
        for template_idx, (shingles, level) in enumerate(zip(hashes, levels)):
            signature = np.multiply.outer(shingles, self._multipliers).min(axis=0)
            for key in signature.view(np.uint64)[: self.bands[level]].tolist():
                self._postings[level][key].append(template_idx)
        self._keys = {
            level: KeySet(np.array(sorted(keys), np.uint64))
            for level, keys in self._postings.items()
        }
        max_window_size = 2 << max(self.bands, default=0)
        stride = max(_WORD_BATCH_SIZE, max_window_size)
        overlap = max_window_size + shingle_words
        self._stretch = re.compile(
            f"({_NEXT_WORD}{{{stride}}}){_NEXT_WORD}{{{overlap}}}"
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return a list of license matches for each text."""
        decoded = [text.decode(errors="replace") for text in texts]
        segments = (
            ((text_idx, start), text[start:end].encode())
            for text_idx, text in enumerate(decoded)
            for start, end in self._stretches(text)
        )
        matches = [set() for _ in texts]
        for locations, chunk in chunk_pieces(segments):
            for (
                segment_idx,
                n_shared,
                n_total,
                n_excess,
                start,
                end,
                template,
            ) in self._verified(chunk):
                text_idx, offset = locations[segment_idx]
                matches[text_idx].add(
                    (
                        n_excess - n_shared,
                        -n_shared / n_total,
                        end - start,
                        offset + start,
                        template,
                    )
                )
        return pa.array(
            list(map(_select_best_matches, matches, decoded)), _MATCHES_TYPE
        )

    def _stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Split a long text into overlapping spans, aligned so every window of the text is a window of some span."""
        start = 0
        while len(text) - start > CHUNK_BYTES and (
            match := self._stretch.match(text, start)
        ):
            yield start, match.end()
            start = match.end(1)
        yield start, len(text)

    def _verified(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, int, int, int, int, int, LicenseTemplate]]:
        """Verify the candidate windows and yield a match for each one that contains its template.

        Each match is (text index, shared shingle count, template shingle count, excess length, start, end, template).
        """
        characters = Characters(texts)
        words = Tokens(characters)
        word_ends = np.cumsum(words.per_text)
        text_offsets = characters.ends - characters.lengths + 1
        for text_idx, start, width, template_idx in set(
            self._retrieve(*self._hashed_shingles(words))
        ):
            start += word_ends[text_idx] - words.per_text[text_idx]
            end = min(start + width + self.shingle_words - 1, word_ends[text_idx])
            window = self._spelt_shingles(characters, words, start, end)
            expected = self._shingles[template_idx]
            shared = expected.intersection(window)
            if len(shared) >= self.min_containment * len(expected) - 1e-9:
                low, high = _min_covering_window(window, shared)
                span = np.array(
                    [
                        words.starts[start + low],
                        words.ends[start + high + self.shingle_words - 1],
                    ]
                )
                search_end = min(span[1] + _LOOK_AHEAD, characters.ends[text_idx])
                if all(
                    regex.search(characters.joined, span[0], search_end)
                    for regex in self._deciding[template_idx]
                ):
                    counts = (
                        len(shared),
                        len(expected),
                        max(high + 1 - low - self._lengths[template_idx], 0),
                    )
                    yield text_idx, *counts, *(
                        span - text_offsets[text_idx]
                    ).tolist(), self.templates[template_idx]

    def _retrieve(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, first shingle, width, template index) for each window that shares a band with a template.

        Each window spans two adjacent blocks, and every second window becomes a block at the next level. MinHash
        values only match when shingles match, so texts that share no shingle with any template are skipped.
        """
        can_collide = np.zeros(len(counts), bool)
        can_collide[run_ids(counts)[self._known.find(shingles)[0]]] = True
        shingles = shingles[np.repeat(can_collide, counts)]
        counts = counts * can_collide
        if not len(shingles):
            return
        layouts = []
        for _ in range(max(self.bands, default=-1) + 1):
            text_ids = run_ids(counts)
            positions = run_positions(counts)
            neighbours = np.arange(len(positions)) + (positions + 1 < counts[text_ids])
            layouts.append(
                (text_ids, positions, neighbours, np.flatnonzero(positions % 2 == 0))
            )
            counts = (counts + 1) // 2
        batch_size = max(_MIN_BANDS_AT_ONCE, _KEYS_AT_ONCE // len(shingles))
        for band_start in range(0, max(self.bands.values(), default=0), batch_size):
            multipliers = self._multipliers[
                ROWS_PER_BAND * band_start : ROWS_PER_BAND * (band_start + batch_size)
            ]
            blocks = np.multiply.outer(shingles, multipliers)
            for level, (text_ids, positions, neighbours, even_indices) in enumerate(
                layouts
            ):
                windows = blocks.take(neighbours, axis=0)
                np.minimum(windows, blocks, out=windows)
                if self.bands.get(level, 0) > band_start:
                    keys = windows.view(np.uint64)[:, : self.bands[level] - band_start]
                    hits, key_ids = self._keys[level].find(keys.ravel())
                    for window, key in zip(
                        (hits // keys.shape[1]).tolist(),
                        self._keys[level].keys[key_ids].tolist(),
                    ):
                        for template_idx in self._postings[level][key]:
                            yield int(text_ids[window]), int(
                                positions[window]
                            ) << level, 2 << level, template_idx
                blocks = windows.take(even_indices, axis=0)

    def _hashed_shingles(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit shingle hashes of all texts, and the shingle count per text."""
        counts = np.maximum(words.per_text - self.shingle_words + 1, 0)
        starts = np.repeat(
            np.cumsum(words.per_text) - words.per_text, counts
        ) + run_positions(counts)
        word_hashes = words.hashes()
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            shingles = shingles * GOLDEN_RATIO_64 + word_hashes[starts + offset]
        return mix64(shingles).astype(np.uint32), counts

    def _spelt_shingles(
        self, characters: Characters, words: Tokens, first: int, end: int
    ) -> list[tuple[str, ...]]:
        spans = zip(words.starts[first:end].tolist(), words.ends[first:end].tolist())
        tokens = [characters.joined[start:stop].lower() for start, stop in spans]
        return list(zip(*(tokens[offset:] for offset in range(self.shingle_words))))


def _phrase_pattern(phrase: str, kind: str) -> re.Pattern:
    """Compile a phrase regex that ignores punctuation and rejects suffixes, as in `version 2.1` or the tag `MIT-0`."""
    words_pattern = r"[\W_]+".join(re.findall(r"[^\W_]+", phrase))
    tag_suffix = r"|-(?!only|or-later)[^\W_]" if kind == TAG else ""
    return re.compile(
        rf"(?<![^\W_]){words_pattern}(?![^\W_]|(?<=[0-9])\.0*[1-9]{tag_suffix})",
        re.IGNORECASE,
    )


def _min_covering_window(
    window: list[tuple[str, ...]], shared: set[tuple[str, ...]]
) -> tuple[int, int]:
    """Return the first and last index of the shortest span of `window` that contains every shingle in `shared`."""
    last_seen, spans = {}, []
    for idx, shingle in enumerate(window):
        if shingle in shared:
            last_seen.pop(shingle, None)
            last_seen[shingle] = idx
            if len(last_seen) == len(shared):
                spans.append((next(iter(last_seen.values())), idx))
    return min(spans, key=lambda span: span[1] - span[0])


def _select_best_matches(found: set[tuple], text: str) -> list[dict]:
    """Greedily select the best non-overlapping matches and return them sorted by start offset."""
    selected, covered = {}, np.zeros(len(text), bool)
    for _, neg_containment, length, start, template in sorted(found):
        end = start + length
        if not covered[start:end].any():
            covered[start:end] = True
            selected[start, end] = {
                "license": template.license,
                "kind": template.kind,
                "containment": -neg_containment,
                "start": start,
                "end": end,
                "passage": text[start:end],
            }
    return [selected[span] for span in sorted(selected)]
