import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm.batches import SegmentCache


def to_binary_array(values):
    return pa.array(values, pa.large_binary())


def make_recording_reverser(computed_segments):
    def reverse(segments):
        computed_segments.extend(segments.to_pylist())
        return pc.binary_reverse(segments)

    return reverse


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("ab", max_size=4).map(str.encode))), st.integers(0, 400)
)
def test_cache_matches_uncached_results_at_any_size(batches, max_bytes):
    cache = SegmentCache(pc.binary_reverse, max_bytes)
    for batch in batches:
        assert cache(to_binary_array(batch)).to_pylist() == [
            segment[::-1] for segment in batch
        ]


def test_computes_each_segment_once_across_batches():
    computed_segments = []
    cache = SegmentCache(make_recording_reverser(computed_segments))
    for n in range(200):
        batch = [b"common", b"word %d" % n, b"word %d" % (n // 2)]
        assert cache(to_binary_array(batch)).to_pylist() == [
            segment[::-1] for segment in batch
        ]
    assert len(computed_segments) == len(set(computed_segments)) == 201


def test_eviction_bounds_cache_size_and_retains_hot_entries():
    computed_segments = []
    cache = SegmentCache(make_recording_reverser(computed_segments), max_bytes=500)
    for n in range(200):
        cache(to_binary_array([b"common", b"word %d" % n]))
        assert cache.entries.nbytes < 600
    assert computed_segments.count(b"common") == 1
