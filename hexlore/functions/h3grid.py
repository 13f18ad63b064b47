"""Geometry of the H3 hexagonal grid, derived at import time.

H3 places an icosahedron on the sphere and lays a hierarchy of hexagons on
each of its faces. Only two published tables are needed to reproduce cell ids:
the centre of every face and the azimuth of its i axis. The 122 base cells and
how each is seen from each face follow from them.
"""

from __future__ import annotations

import itertools

import numpy as np

# Numeric constants of the H3 grid definition.
SQRT7 = 7 ** 0.5
SQRT3_2 = 0.75 ** 0.5  # sin(60 deg)
RES0_U_GNOMONIC = (3 - 5 ** 0.5) / 2
AP7_ROT_RADS = np.arcsin((3 / 28) ** 0.5)
MAX_RES = 15

# H3 icosahedron face centres as (latitude, longitude) in radians, faces 0-19.
FACE_CENTER_GEO = (
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-1.054751253523952054, 1.794075294689396615),
    (-1.307747883455638156, -0.604647643711872080),
    (-0.803582649718989942, -1.893195233972397139),
)

# H3 azimuth (radians, clockwise from north) of each face's Class II i axis,
# faces 0-19. The j and k axes follow at -120 and -240 degrees.
FACE_AXIS_AZ = (
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 2.361378999196363184,
    3.664438879055192436, 3.804819692245439833,
)

# Digits: 0 centre, 1 k, 2 j, 3 jk, 4 i, 5 ik, 6 ij; 7 marks an unused level.
ROTATE_CCW = (0, 5, 3, 1, 6, 4, 2)
K_DIGIT = 1


def face_axes(res: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the 20 faces: their centres, and one step along the lattice axes a and b of ``res``.

    The axes are 120 degrees apart; (i, j, k) is the point a = i - k, b = j - k.
    """
    lat, lng = np.array(FACE_CENTER_GEO).T
    centre = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    north = np.stack([-np.sin(lat) * np.cos(lng), -np.sin(lat) * np.sin(lng), np.cos(lat)], axis=1)
    east = np.stack([-np.sin(lng), np.cos(lng), np.zeros(20)], axis=1)
    # Azimuths turn clockwise; the lattice of odd levels is turned once more.
    turn = np.array(FACE_AXIS_AZ)[:, None] - (AP7_ROT_RADS if res % 2 else 0.0)
    x, y = np.cos(turn) * north + np.sin(turn) * east, np.sin(turn) * north - np.cos(turn) * east
    unit = RES0_U_GNOMONIC / SQRT7 ** res
    return centre, x * unit, (y * SQRT3_2 - x / 2) * unit


# Base cells lie at these points (i, j, k) of a face: its centre, three inside, three on edges, three at corners.
_INSIDE = ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1), (2, 0, 0), (0, 2, 0), (0, 0, 2))
_CORNERS = {(2, 0, 0): 3, (0, 2, 0): 5, (0, 0, 2): 6}  # with the digit that points into the face
_DIGIT_AT_ANGLE = {0: 4, 60: 6, 120: 2, 180: 3, 240: 1, 300: 5}


def base_cells() -> tuple[frozenset, dict]:
    """The base cells that are pentagons, and what each face sees at each point.

    The latter maps (face, i, j, k) to the base cell, the turns of 60 degrees
    from the face's frame to the cell's, and whether the cell is a pentagon
    that is turned clockwise there. Base cells are numbered from north to
    south. A cell's frame is that of the face that has it at (1, 1, 0), or at
    (2, 0, 0) if it is a pentagon, with the lowest number.
    """
    centre, a_step, b_step = face_axes(0)

    def towards(face: int, i: float, j: float, k: float) -> np.ndarray:
        v = centre[face] + (i - k) * a_step[face] + (j - k) * b_step[face]
        return v / np.linalg.norm(v)

    def angle(face: int, start: np.ndarray, end: np.ndarray) -> float:
        """Direction from one vector to another in a face's plane, in degrees from its i axis."""
        a, b = (v / (v @ centre[face]) for v in (start, end))
        x = a_step[face]
        y = np.cross(centre[face], x)
        return np.degrees(np.arctan2((b - a) @ y, (b - a) @ x)) % 360

    cells: list[tuple[np.ndarray, list]] = []
    for face, point in itertools.product(range(20), _INSIDE):
        v = towards(face, *point)
        seen = next((at for w, at in cells if v @ w > 1 - 1e-10), None)
        if seen is None:
            cells.append((v, seen := []))
        seen.append((face, point))
    cells.sort(key=lambda c: -c[0][2])
    vectors = np.array([v for v, _ in cells])
    pentagons = frozenset(n for n, (_, at) in enumerate(cells) if len(at) == 5)
    home = [min([x for x in at if x[1] == ((2, 0, 0) if len(at) == 5 else (1, 1, 0))] or at) for _, at in cells]

    lookup = {}
    for face, point in itertools.product(range(20), itertools.product(range(3), repeat=3)):
        if min(point):
            continue
        v = towards(face, *point)
        cell = int(np.argmax(vectors @ v))
        own, turns = home[cell][0], 0
        if cell in pentagons and face != own and point in _CORNERS:
            # Five faces meet, so they lie 72 degrees apart, and turns pass over the missing direction k.
            steps = round(((angle(own, v, centre[face]) - 180) % 360) / 72)
            digit, target = _CORNERS[point], _DIGIT_AT_ANGLE[(240 + 60 * steps) % 360]
            while digit != target:
                digit, turns = ROTATE_CCW[digit], turns + 1
                if digit == K_DIGIT:
                    digit = ROTATE_CCW[digit]
        elif face != own:
            turns = round(angle(own, v, towards(face, point[0] + 1e-4, *point[1:])) / 60) % 6
        lookup[(face, *point)] = cell, turns, cell in pentagons and (face, (0, 2, 0)) in cells[cell][1]
    return pentagons, lookup
