"""Map-side detection of licence notices in documents.

Texts and templates are compared as word shingles, ignoring case and punctuation. A text matches a
template if a passage up to 1.5 times the template's length contains enough of its shingles.

Templates of similar length share an index. Each text is split into windows with 50% overlap, so
every such passage falls within one window. A window's MinHash bands retrieve candidate templates,
which are then verified by exact containment. A window's signature only includes shingles from the
index's templates, and windows with too few of them to match any template are not hashed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gristline.llm.hashing import FingerprintTable, mix_bits, shingles, split_words
from gristline.llm.license_notices import common_notices
from gristline.llm.minhash import compute_band_keys, bands_needed
from gristline.llm.ragged import (
    flatten_cells,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from gristline.llm.tasks import WorkerLocal, prepare_for_python_tasks

# Templates are broadcast, so their total size is capped. All SPDX licence texts use about half.
MAX_TEMPLATE_BYTES = 10 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PASSAGE_LENGTH_FACTOR = 1.5
_KEYS_PER_STEP = 2**19
_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters, including the containment threshold and false negative probability."""

    containment: float = 0.8
    shingle_words: int = 3
    band_rows: int = 2
    miss_chance: float = 1e-6


class _Template:
    def __init__(self, name: str, text: str, config: MatchConfig) -> None:
        words = split_words(pa.array([text], pa.string()), _SEPARATORS)
        if len(words.hashes) < config.shingle_words:
            raise ValueError(
                f"A template of {name} has fewer than {config.shingle_words} words"
            )
        hashes, _ = shingles(words, config.shingle_words)
        self.name, self.shingles = name, np.unique(hashes)
        self.span = math.ceil(_PASSAGE_LENGTH_FACTOR * len(hashes))
        self.needed = max(
            1, math.ceil(round(config.containment * len(self.shingles), 9))
        )

    def best_passage(
        self, positions: np.ndarray, hashes: np.ndarray
    ) -> tuple[int, int, int]:
        """Return the best passage's shared shingle count and its first and last positions.

        ``hashes`` holds one text's shingles, and their ``positions`` must be in ascending order.
        """
        is_shared = np.isin(hashes, self.shingles)
        positions = positions[is_shared]
        hashes = hashes[is_shared]
        if len(positions) < self.needed:
            return 0, 0, 0
        order = np.argsort(hashes, stable=True)
        is_duplicate = hashes[order[1:]] == hashes[order[:-1]]
        prev_idx = np.full(len(positions), -1)
        prev_idx[order[1:][is_duplicate]] = order[:-1][is_duplicate]
        # A shingle counts towards passages starting within range and after its previous occurrence.
        min_starts = np.maximum(
            np.searchsorted(positions, positions - self.span, "right"), prev_idx + 1
        )
        n_shared = np.cumsum(
            np.bincount(min_starts, minlength=len(positions))
        ) - np.arange(len(positions))
        first = int(n_shared.argmax())
        last = np.flatnonzero(min_starts <= first)[-1]
        return int(n_shared[first]), int(positions[first]), int(positions[last])


class _BandIndex:
    """A MinHash LSH index of templates whose passages are at most ``stride`` shingles long."""

    def __init__(
        self, templates: list[_Template], stride: int, config: MatchConfig
    ) -> None:
        self._templates = templates
        self._stride = stride
        self._band_rows = config.band_rows
        hashes = np.concatenate([template.shingles for template in templates])
        self._known = np.unique(hashes)
        self._needed = min(template.needed for template in templates)
        # Lower bound on the Jaccard similarity between a template and a window that matches it.
        max_window_size = min(2 * stride, len(self._known))
        min_similarity = min(
            t.needed / (max_window_size + len(t.shingles) - t.needed) for t in templates
        )
        self._n_bands = bands_needed(
            min_similarity, config.band_rows, config.miss_chance
        )

        keys = self._keys(
            hashes, lengths_to_offsets([len(t.shingles) for t in templates])
        )
        order = np.argsort(keys)
        self._holders = order // self._n_bands
        self._bounds = run_offsets(keys[order])
        self._buckets = FingerprintTable.with_room(2 * len(self._bounds))
        self._buckets.put(
            keys[order[self._bounds[:-1]]], np.arange(1, len(self._bounds))
        )

    def _keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        keys = compute_band_keys(hashes, offsets, self._n_bands, self._band_rows)
        return mix_bits(keys + mix_bits(np.arange(self._n_bands))).ravel()

    def retrieve(
        self, text: np.ndarray, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, _Template]]:
        """Yield candidate (text index, template) pairs that collide in at least one band.

        The arguments are parallel arrays of each shingle's text index, position and hash.
        """
        shingle_idx = np.flatnonzero(np.isin(hashes, self._known))
        half_window_ids = positions[shingle_idx] // self._stride
        shingle_idx = np.tile(shingle_idx, 2)
        window_ids = np.concatenate([half_window_ids, half_window_ids + 1])
        order = np.lexsort([window_ids, text[shingle_idx]])
        shingle_idx = shingle_idx[order]
        window_ids = window_ids[order]
        offsets = run_offsets(text[shingle_idx], window_ids)
        has_enough_shingles = np.diff(offsets) >= self._needed
        starts = offsets[:-1][has_enough_shingles]
        sizes = np.diff(offsets)[has_enough_shingles]

        step = max(1, _KEYS_PER_STEP // self._n_bands)
        n_templates = len(self._templates)
        for i in range(0, len(starts), step):
            window_starts = starts[i : i + step]
            window_sizes = sizes[i : i + step]
            keys = self._keys(
                hashes[shingle_idx[concat_ranges(window_starts, window_sizes)]],
                lengths_to_offsets(window_sizes),
            )
            buckets = self._buckets.get(keys)
            hits = np.flatnonzero(buckets)
            begin = self._bounds[buckets[hits] - 1]
            end = self._bounds[buckets[hits]]
            text_idx = text[shingle_idx[window_starts[hits // self._n_bands]]][
                parent_indices(end - begin)
            ]
            pairs = np.unique(
                text_idx * n_templates
                + self._holders[concat_ranges(begin, end - begin)]
            )
            for pair in pairs.tolist():
                yield pair // n_templates, self._templates[pair % n_templates]


class LicenseScanner:
    """Detects licence notices in batches of texts."""

    def __init__(self, config: MatchConfig, notices: Sequence[tuple[str, str]]) -> None:
        self._width = config.shingle_words
        templates = [_Template(name, text, config) for name, text in notices]
        by_stride = defaultdict(list)
        for template in templates:
            by_stride[2 ** math.ceil(math.log2(template.span))].append(template)
        self._indexes = [
            _BandIndex(group, stride, config) for stride, group in by_stride.items()
        ]
        known_shingles = np.unique(
            np.concatenate([template.shingles for template in templates])
        )
        # Most shingles are in no template. A low load factor usually rejects them in one probe.
        self._known = FingerprintTable.with_room(len(known_shingles) + 2**14, np.uint8)
        self._known.put(known_shingles, np.ones(len(known_shingles), np.uint8))

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the best match per licence for each text."""
        words = split_words(texts, _SEPARATORS)
        hashes, offsets = shingles(words, self._width)
        known_idx = np.flatnonzero(self._known.get(hashes))
        text_idx = np.searchsorted(offsets, known_idx, "right") - 1
        positions, hashes, known_offsets = (
            known_idx - offsets[text_idx],
            hashes[known_idx],
            np.searchsorted(known_idx, offsets),
        )
        data, byte_offsets = flatten_cells(texts)

        def to_char_offset(row: int, byte_offset: int) -> int:
            return int(
                np.count_nonzero(data[byte_offsets[row] : byte_offset] & 0xC0 != 0x80)
            )

        scored_matches = []
        candidates = {
            pair
            for index in self._indexes
            for pair in index.retrieve(text_idx, positions, hashes)
        }
        for row, template in candidates:
            row_slice = slice(known_offsets[row], known_offsets[row + 1])
            n_shared, first, last = template.best_passage(
                positions[row_slice], hashes[row_slice]
            )
            if n_shared >= template.needed:
                start = to_char_offset(row, words.starts[words.offsets[row] + first])
                end = to_char_offset(
                    row, words.ends[words.offsets[row] + last + self._width - 1]
                )
                containment = n_shared / len(template.shingles)
                scored_matches.append((row, -containment, start, -end, template.name))

        matches = [{} for _ in range(len(texts))]
        for row, containment, start, end, name in sorted(scored_matches):
            match = {
                "license": name,
                "containment": -containment,
                "start": start,
                "end": -end,
            }
            matches[row].setdefault(name, match)
        return [list(by_name.values()) for by_name in matches]


def find_licenses(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add a ``licenses`` column with the best match for each licence detected in the text.

    ``notices`` holds (licence, template text) pairs and defaults to ``common_notices``. Each match
    has the ``license``, the ``containment``, and the passage's ``start`` and exclusive ``end`` in
    code points. Matches are sorted by highest containment, then earliest start, then longest span.
    Null or empty texts have no matches. All rows and their other columns are preserved, including
    duplicate rows and rows with a null id.
    """
    notices = list(common_notices() if notices is None else notices)
    if not 0 < sum(len(text.encode()) for _, text in notices) <= MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_BYTES} bytes in all"
        )
    scanner = WorkerLocal(
        documents.sparkSession, partial(LicenseScanner, config), notices
    )

    @arrow_udf(_MATCHES_SCHEMA)
    def scan_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.get().scan(texts), pa.list_(_MATCH_ARROW_TYPE))

    return prepare_for_python_tasks(documents).withColumn(
        "licenses", scan_licenses.asNondeterministic()("text")
    )
