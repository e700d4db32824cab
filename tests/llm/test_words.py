"""Words of texts as hashes, and the memory that hashing keeps."""

import pyarrow as pa

from loglens.llm import words


def test_hashes_do_not_depend_on_place_and_keep_little_memory():
    long = "x" * (2 * words.HASHED_BYTES + 3)
    alone = [int(words.hashed_words(pa.array([w]))[0][0]) for w in ("a", long, "End")]
    found, first = words.hashed_words(pa.array([f"a {long}", None, f"{'b ' * 5}{long} end"]))
    assert first.tolist() == [0, 2, 2, 9]
    assert [int(found[k]) for k in (0, 1, 7, 8)] == [alone[0], alone[1], alone[1], alone[2]]
    assert sum(table.nbytes for table in words._POWERS) <= 4 << 20
