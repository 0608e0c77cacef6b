import numpy as np
import pytest

from dbvitals.llm.id_coder import decode_block, encode_block


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 5000, 70001])
def test_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49407).astype(np.uint32)
    ids[n // 2:] = ids[:n - n // 2]
    packed = encode_block(ids)
    assert (decode_block(packed) == ids).all()
    if n > 5000:
        assert len(packed) < 2 * n
    for value in (0, 2**17):
        same = np.full(n, value, np.uint32)
        assert (decode_block(encode_block(same)) == same).all()


def test_damage_is_noticed():
    packed = bytearray(encode_block(np.arange(3000, dtype=np.uint32) % 77))
    packed[len(packed) // 2] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(packed))
    with pytest.raises(ValueError):
        decode_block(bytes(packed[:-1]))


def test_lanes_share_one_stream():
    rng = np.random.default_rng(5)
    ids = rng.integers(0, 40000, 1 << 18, np.uint32)
    # Ids without any pattern cost little more than their 15.3 bits and the 8 bytes of each lane.
    packed = encode_block(ids)
    assert (decode_block(packed) == ids).all()
    assert len(packed) < 2 * len(ids)
