"""H3 cell ids of points.

A point on the sphere is a vector. Seen from the centre of the icosahedron
face closest to it, its place in the hexagon lattice of a resolution is two
ratios of dot products. The lattice point then climbs to one of the 122 base
cells, two levels at a time: two levels make the lattice seven times coarser,
so the remainders of its coordinates by 7 name both digits of the id.

The arithmetic is a small NumPy function over Arrow batches. As a native
expression it gives the same ids, but takes five times as long.

The validity test is a native Spark predicate, so a filter on it reaches the
Parquet scan. Callers filter on :func:`valid_point` rather than on the cell
id: a filter on the id would make Spark compute it twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hexlore.functions import h3grid as G

NEIGHBOURS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))


def _check_res(res) -> None:
    if not isinstance(res, (int, np.integer)) or isinstance(res, bool) or not 0 <= res <= G.MAX_RES:
        raise ValueError(f"H3 resolution must be an integer in 0..15, got {res!r}")


def _climbs() -> np.ndarray:
    """Climbs of two levels from the lattice points (a, b) with a and b below 7, at 7 * a + b: the point reached and both digits."""
    # Climbing a level applies one of these matrices, divides by 7 and rounds; the other one leads back.
    even, odd = np.array([[2, 1], [-1, 3]]), np.array([[3, -1], [1, 2]])
    out = []
    for a in range(7):
        for b in range(7):
            at, digits = np.array([a, b]), 0
            for unit, up, down in ((1, even, odd), (8, odd, even)):
                above = np.rint(up @ at / 7).astype(int)
                i, j = at - down @ above
                at, digits = above, digits + unit * int(4 * i + 2 * j - 7 * min(i, j, 0))
            out.append((*at, digits))
    return np.array(out).T


def _pentagon_turns(clockwise: bool, rotation: int, lead: int) -> int:
    """Turns of an id below a pentagon, which has no cells in direction k: a turn that leads there goes on."""
    turns = 0 if lead != G.K_DIGIT else 5 if clockwise else 1
    for _ in range(turns):
        lead = G.ROTATE_CCW[lead]
    for _ in range(rotation):
        for _ in range(2 if G.ROTATE_CCW[lead] == G.K_DIGIT else 1):
            lead, turns = G.ROTATE_CCW[lead], turns + 1
    return turns % 6


def _base_cells() -> tuple[np.ndarray, np.ndarray]:
    """Base cell * 32 + way to turn, by face and point (i, j, k) as a number of base 3; turns by way and leading digit."""
    ways = [(r,) * 7 for r in range(6)] + [tuple(_pentagon_turns(cw, r, lead) for lead in range(7)) for cw in (False, True) for r in range(6)]
    pentagons, lookup = G.base_cells()
    cells = np.zeros(20 * 27, np.int64)
    for (face, i, j, k), (cell, turns, clockwise) in lookup.items():
        cells[face * 27 + i * 9 + j * 3 + k] = cell * 32 + turns + (6 + 6 * clockwise if cell in pentagons else 0)
    return cells, np.array(ways)


_CLIMBS = _climbs()
_BASE_CELLS, _TURNS = _base_cells()
_TURNED = [np.arange(7)]  # the digits after 0 to 5 turns
for _ in range(5):
    _TURNED.append(np.array(G.ROTATE_CCW)[_TURNED[-1]])
_TURNED = np.array(_TURNED)


def vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Vectors of points in degrees."""
    la, lo = np.radians(lat), np.radians(np.where(lon == -180.0, 180.0, lon))  # one meridian, one spelling
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


def lattice_points(points: np.ndarray, res: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest face of each vector, and its lattice point (a, b) there."""
    centre, a_step, b_step = G.face_axes(res)
    heights = points @ centre.T
    face = np.argmax(heights, axis=1)
    at = points / heights[np.arange(len(face)), face][:, None]
    # Steps have length 1 / scale and are 120 degrees apart, so these are u = 2a - b and v = 2b - a.
    # A cell's borders lie at whole numbers of u, v and u + v.
    twice = 2 / (a_step[0] @ a_step[0])
    u, v = (twice * np.einsum("nd,nd->n", at, step[face]) for step in (a_step, b_step))
    both = np.floor(u + v)
    return face, *(np.floor((np.floor(w) + both + 2) / 3).astype(np.int64) for w in (u, v))


def cells_of_vectors(points: np.ndarray, res: int) -> np.ndarray:
    """Packed 64-bit ids of the cells that vectors point to."""
    face, a, b = lattice_points(points, res)
    if res % 2:  # start at the point's centre child, whose digit is dropped again
        a, b = 3 * a - b, a + 2 * b
    digits = np.zeros(len(a), np.int64)
    for n in range((res + 1) // 2):
        up_a, up_b, two = _CLIMBS[:, a % 7 * 7 + b % 7]
        a, b, digits = a // 7 + up_a, b // 7 + up_b, digits + (two << 6 * n)
    each = [digits >> 3 * (n + res % 2) & 7 for n in range(res)]
    lead = np.zeros(len(a), np.int64)
    for digit in each:
        lead = np.where(digit > 0, digit, lead)
    low = np.minimum(np.minimum(a, b), 0)
    base = _BASE_CELLS[face * 27 + (a - low) * 9 + (b - low) * 3 - low]
    turns, unused = _TURNS[base % 32, lead], G.MAX_RES - res
    ids = (1 << 59) + (res << 52) + (base // 32 << 45) + 8 ** unused - 1
    for n, digit in enumerate(each):
        ids += _TURNED[turns, digit] << 3 * (n + unused)
    return ids


def cells_of_points(lat: np.ndarray, lon: np.ndarray, res: int) -> np.ndarray:
    """Packed ids of the cells of points in degrees; -1 for invalid points."""
    _check_res(res)
    with np.errstate(invalid="ignore"):
        valid = (np.abs(lat) <= 90.0) & (np.abs(lon) <= 180.0)
    ids = np.full(len(lat), -1, np.int64)
    ids[valid] = cells_of_vectors(vectors(lat[valid], lon[valid]), res)
    return ids


def neighbour_cells_of_points(lat: np.ndarray, lon: np.ndarray, res: int) -> np.ndarray:
    """Ids of the six cells around the cell of each valid point, shape (n, 6).

    Each is the cell at the centre of an adjacent lattice point of the point's
    face, wherever on the sphere that lies. Beside a pentagon two can be one.
    """
    centre, a_step, b_step = G.face_axes(res)

    def at(face: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return centre[face] + a[:, None] * a_step[face] + b[:, None] * b_step[face]

    # A cell may reach over an edge, so steps start on the face that holds its centre.
    face, a, b = lattice_points(at(*lattice_points(vectors(lat, lon), res)), res)
    return np.stack([cells_of_vectors(at(face, a + i, b + j), res) for i, j in NEIGHBOURS], axis=1)


def _cell_udf(res: int):
    @pandas_udf("long")
    def cell_ids(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lat, lon in batches:
            ids = cells_of_points(lat.to_numpy(dtype=float, na_value=np.nan),
                                  lon.to_numpy(dtype=float, na_value=np.nan), res)
            yield pd.Series(ids).astype("Int64").mask(ids < 0)
    return cell_ids


def _neighbours_udf(res: int):
    @pandas_udf("array<long>")
    def neighbour_ids(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for lat, lon in batches:
            points = [c.to_numpy(dtype=float, na_value=np.nan) for c in (lat, lon)]
            valid = cells_of_points(*points, res) >= 0
            near = iter(neighbour_cells_of_points(*(c[valid] for c in points), res))
            yield pd.Series([sorted({int(x) for x in next(near)}) if ok else None for ok in valid])
    return neighbour_ids


def valid_point(lat: Column, lon: Column) -> Column:
    """True for finite coordinates with latitude in [-90, 90] and longitude in [-180, 180].

    Written as a plain conjunction so that Spark can push the NULL checks and
    range bounds to the Parquet scan. It is never NULL: a NULL coordinate makes
    its ``isNotNull`` term false, and false AND NULL is false.
    """
    return (lat.isNotNull() & lon.isNotNull()
            & (lat >= -90.0) & (lat <= 90.0) & (lon >= -180.0) & (lon <= 180.0)
            & ~F.isnan(lat) & ~F.isnan(lon))


def cell_id_to_string(cell: Column) -> Column:
    """15 lower-case hex digits of a packed id."""
    return F.lower(F.hex(cell))


def cell_string_to_id(cell: Column) -> Column:
    return F.conv(cell, 16, 10).cast("long")


def h3_cell(lat: Column, lon: Column, res: int = 8) -> Column:
    """The H3 cell of resolution ``res`` holding (lat, lon) in degrees, as text.

    NULL for points that are not valid (see :func:`valid_point`). Longitudes
    180 and -180 give one cell.
    """
    _check_res(res)
    lat, lon = lat.cast("double"), lon.cast("double")
    return F.when(valid_point(lat, lon), cell_id_to_string(_cell_udf(res)(lat, lon)))


def h3_neighbours(lat: Column, lon: Column, res: int = 8) -> Column:
    """Ids, as text, of the cells adjacent to the cell holding a valid point; NULL for other points."""
    _check_res(res)
    lat, lon = lat.cast("double"), lon.cast("double")
    return F.when(valid_point(lat, lon), F.transform(_neighbours_udf(res)(lat, lon), cell_id_to_string))


def with_h3_index(df: DataFrame, lat: str | Column, lon: str | Column, res: int = 8,
                  out: str = "h3_index") -> DataFrame:
    """Adds ``out``: the H3 cell of resolution ``res`` holding each row's point."""
    latc = F.col(lat) if isinstance(lat, str) else lat
    lonc = F.col(lon) if isinstance(lon, str) else lon
    return df.withColumn(out, h3_cell(latc, lonc, res))
