"""Exchange numeric columns between the shards of an iterative job through Spark's shuffle.

One row per token would take several times the space of the text. Instead, each row is a whole
shard-to-shard message, dictionary-encoded and compressed. Replies list their values in request
order, so keys are only shuffled once.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

_COMPRESSION_LEVEL = 1


class Message(NamedTuple):
    """Serialised columns addressed to one ``level`` of the destination shard."""

    level: int
    topic: str
    sender: int
    payload: bytes


RoutedMessage = tuple[int, Message]


def pack(*columns: np.ndarray) -> bytes:
    """Dictionary-encode columns into a payload, compressing the codes' byte planes separately."""
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    parts = []
    for column in columns:
        encoded = pa.array(column).dictionary_encode()
        values = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
        planes = codes.view(np.uint8).reshape(-1, codes.itemsize).T
        parts.append(
            (values.dtype.str, [compress(part.tobytes()) for part in (values, *planes)])
        )
    return pickle.dumps(parts)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decode a payload created by `pack` into its original columns."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = []
    for dtype, parts in pickle.loads(payload):
        values, *planes = (np.frombuffer(decompress(part), np.uint8) for part in parts)
        codes = np.stack(planes, axis=1).view(f"u{len(planes)}").ravel()
        columns.append(values.view(dtype)[codes])
    return columns


class Inbox:
    """Messages received by one level of a shard. Results do not depend on arrival order."""

    def __init__(self, messages: Iterable[RoutedMessage], level: int) -> None:
        self._by_topic: dict[str, list[Message]] = defaultdict(list)
        self._senders: dict[str, tuple[list[int], list[int]]] = {}
        for _, message in messages:
            if message.level == level:
                self._by_topic[message.topic].append(message)

    def __contains__(self, topic: str) -> bool:
        return topic in self._by_topic

    def read(self, topic: str) -> list[np.ndarray]:
        """Return the columns of all messages on a topic, concatenated in sender order."""
        messages = sorted(self._by_topic[topic])
        parts = [unpack(message.payload) for message in messages]
        self._senders[topic] = [message.sender for message in messages], [
            len(part[0]) for part in parts
        ]
        return [
            np.concatenate([part.pop(0) for part in parts])
            for _ in range(len(parts[0]))
        ]

    def replies(
        self, topic: str, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Split ``values`` by sender. Expects one value for each row returned by `read`."""
        senders, sizes = self._senders[topic]
        return zip(senders, np.split(values, np.cumsum(sizes)[:-1]), strict=True)
