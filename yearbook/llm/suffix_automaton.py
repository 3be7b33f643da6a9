"""Word-level suffix automaton for computing matching statistics against a few thousand passages.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985. For n
words, the automaton has fewer than 2n states and 3n edges. These are stored in flat arrays, so it
is cheap to serialize and does not need to be rebuilt after deserialization.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearbook.llm.batches import TokenizedTexts, prefix_sums

_PASSAGE_SEPARATOR = -1
_UNKNOWN_WORD = -2


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton with edges in compressed sparse row (CSR) layout.

    The edges of state s are at indices ``first_edge[s]:first_edge[s + 1]``, sorted by symbol.
    """

    vocabulary: pa.Array
    first_edge: np.ndarray
    edge_symbol: np.ndarray
    edge_target: np.ndarray
    suffix_link: np.ndarray
    depth: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array) -> SuffixAutomaton:
        """Build an automaton that recognizes every word sequence contained in a single passage."""
        words = TokenizedTexts.of(passages)
        symbols = np.insert(words.ids, words.offsets[1:-1], _PASSAGE_SEPARATOR)
        edges, suffix_link, depth = _build_states(symbols.tolist())
        out_degrees = np.fromiter(map(len, edges), np.int32)
        edge_symbol = np.fromiter(chain.from_iterable(edges), np.int32)
        edge_target = np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32
        )
        order = np.argsort(
            (np.repeat(np.arange(len(edges)), out_degrees) << 32) + edge_symbol
        )
        arrays = (
            prefix_sums(out_degrees),
            edge_symbol[order],
            edge_target[order],
            suffix_link,
            depth,
        )
        return cls(
            words.vocabulary, *(np.asarray(values, np.int32) for values in arrays)
        )

    def to_bytes(self) -> bytes:
        """Serialize the arrays as a compressed, single-row Arrow IPC stream."""
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(v)], v)
                for name, v in vars(self).items()
            }
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        """Deserialize an automaton written by `to_bytes`."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        vocabulary, *arrays = (
            pa.ipc.open_stream(serialized, options=options).read_next_batch().columns
        )
        return cls(vocabulary.values, *(column.values.to_numpy() for column in arrays))

    def matching_statistics(self, words: TokenizedTexts) -> np.ndarray:
        """Return the length of the longest match ending at each word, within that word's text."""
        symbol_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        boundaries = words.offsets[1:-1]
        lengths = self._walk(
            np.insert(symbol_ids[words.ids], boundaries, _UNKNOWN_WORD).tolist()
        )
        return np.delete(
            np.array(lengths, np.int32), boundaries + np.arange(len(boundaries))
        )

    def _walk(self, symbols: Iterable[int]) -> list[int]:
        first_edge = memoryview(self.first_edge)
        edge_symbol = memoryview(self.edge_symbol)
        edge_target = memoryview(self.edge_target)
        suffix_link = memoryview(self.suffix_link)
        depth = memoryview(self.depth)
        state, length, lengths = 0, 0, []
        for symbol in symbols:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_symbol, symbol, first_edge[state], end)
                if edge < end and edge_symbol[edge] == symbol:
                    state, length = edge_target[edge], length + 1
                    break
                if state == 0:
                    break
                state = suffix_link[state]
                length = depth[state]
            lengths.append(length)
        return lengths


def _build_states(
    symbols: Iterable[int],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Compute each state's edges, suffix link and depth using the online construction algorithm."""
    edges = [{}]
    suffix_link = [-1]
    depth = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if depth[target] == depth[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        suffix_link.append(suffix_link[target])
        depth.append(depth[state] + 1)
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = suffix_link[state]
        suffix_link[target] = suffix_link[last] = clone
    return edges, suffix_link, depth
