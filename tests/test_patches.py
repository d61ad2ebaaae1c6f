"""Tests for grouping a detector's positive responses into connected components."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitewarden.functions.pixels import find_tiled_components


def flood_fill_patches(values):
    """Yield the plane, bounding box, pixel count and sum of each connected component, using flood fill."""
    unvisited = set(map(tuple, np.argwhere(values > 0).tolist()))
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for plane, y, x in component:
            neighbours = {
                (plane, y - 1, x),
                (plane, y + 1, x),
                (plane, y, x - 1),
                (plane, y, x + 1),
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        _, ys, xs = zip(*component, strict=True)
        yield plane, [min(xs), min(ys), max(xs) + 1, max(ys) + 1], len(component), sum(
            values[pixel] for pixel in component
        )


@settings(deadline=None)
@given(st.integers(0, 1000), st.integers(1, 12), st.integers(1, 12), st.integers(1, 12))
def test_components_match_flood_fill_for_any_tile_size(seed, height, width, tile_rows):
    values = (
        np.random.default_rng(seed).integers(-2, 5, (3, height, width)).astype(float)
    )
    components = find_tiled_components(
        values[:, top : top + tile_rows] for top in range(0, height, tile_rows)
    )
    assert list(zip(*[field.tolist() for field in components], strict=True)) == list(
        flood_fill_patches(values)
    )


def test_background_pixels_are_not_labelled():
    values = np.full((80, 100, 100), -1.0)
    values[7, 10:30, 20:50] = 1
    tracemalloc.start()
    components = find_tiled_components([values])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (components.planes.tolist(), components.boxes.tolist()) == (
        [7],
        [[20, 10, 50, 30]],
    )
    assert peak_bytes < values.nbytes / 4
