"""What a worker remembers while it encodes stays bounded, and forgetting changes no result."""

import base64

from offerlens.llm import bpe_codec


def test_remembered_pieces_are_bounded():
    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    codec = bpe_codec.Codec(ranks)
    codec.encode([" ".join(map(str, range(150_000)))])  # made-up text of many different words
    ids, places = codec.encode(["one two"])[0]
    assert bytes(ids.tolist()) == b"one two" and places.tolist() == list(range(7))
    assert len(codec.placed.first) + len(codec.placed.rest) < 10
