"""Geometry of the H3 hexagonal grid: constants, derived lookup tables and
vectorised numpy helpers.

The H3 grid projects each of the 20 faces of an icosahedron gnomonically onto a
plane and lays an aperture-7 hexagon hierarchy over it.  The published
constants below fix the icosahedron's orientation, each face's axis direction
and each base cell's home position; everything else (which base cell sits at a
face position, how face coordinate frames relate) is derived from them by
geometry when this module is imported.

The numpy helpers serve two purposes: deriving the small lookup tables that the
Spark column expressions in :mod:`hexsignal.functions.hexgrid` embed as
literals, and computing cell outlines inside Arrow-batched pandas UDFs, one
batch of distinct cells at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# Icosahedron face centres as (latitude, longitude) in radians, faces 0-19.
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
    (-0.803582649718989942, -1.893195233972397139),
    (-1.307747883455638156, -0.604647643711872080),
    (-1.054751253523952054, 1.794075294689396615),
)

# Azimuth in radians of each face's Class II i-axis, seen from the face centre.
FACE_I_AXIS_AZIMUTH = (
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
)

# Home position of base cells 0-121: (face, i, j, k) at resolution 0.
# Pentagons are the base cells at a face vertex, ijk (2, 0, 0).
BASE_CELL_HOME = (
    (1, 1, 0, 0), (2, 1, 1, 0), (1, 0, 0, 0), (2, 1, 0, 0), (0, 2, 0, 0),
    (1, 1, 1, 0), (1, 0, 0, 1), (2, 0, 0, 0), (0, 1, 0, 0), (2, 0, 1, 0),
    (1, 0, 1, 0), (1, 0, 1, 1), (3, 1, 0, 0), (3, 1, 1, 0), (11, 2, 0, 0),
    (4, 1, 0, 0), (0, 0, 0, 0), (6, 0, 1, 0), (0, 0, 0, 1), (2, 0, 1, 1),
    (7, 0, 0, 1), (2, 0, 0, 1), (0, 1, 1, 0), (6, 0, 0, 1), (10, 2, 0, 0),
    (6, 0, 0, 0), (3, 0, 0, 0), (11, 1, 0, 0), (4, 1, 1, 0), (3, 0, 1, 0),
    (0, 0, 1, 1), (4, 0, 0, 0), (5, 0, 1, 0), (0, 0, 1, 0), (7, 0, 1, 0),
    (11, 1, 1, 0), (7, 0, 0, 0), (10, 1, 0, 0), (12, 2, 0, 0), (6, 1, 0, 1),
    (7, 1, 0, 1), (4, 0, 0, 1), (3, 0, 0, 1), (3, 0, 1, 1), (4, 0, 1, 0),
    (6, 1, 0, 0), (11, 0, 0, 0), (8, 0, 0, 1), (5, 0, 0, 1), (14, 2, 0, 0),
    (5, 0, 0, 0), (12, 1, 0, 0), (10, 1, 1, 0), (4, 0, 1, 1), (12, 1, 1, 0),
    (7, 1, 0, 0), (11, 0, 1, 0), (10, 0, 0, 0), (13, 2, 0, 0), (10, 0, 0, 1),
    (11, 0, 0, 1), (9, 0, 1, 0), (8, 0, 1, 0), (6, 2, 0, 0), (8, 0, 0, 0),
    (9, 0, 0, 1), (14, 1, 0, 0), (5, 1, 0, 1), (16, 0, 1, 1), (8, 1, 0, 1),
    (5, 1, 0, 0), (12, 0, 0, 0), (7, 2, 0, 0), (12, 0, 1, 0), (10, 0, 1, 0),
    (9, 0, 0, 0), (13, 1, 0, 0), (16, 0, 0, 1), (15, 0, 1, 1), (15, 0, 1, 0),
    (16, 0, 1, 0), (14, 1, 1, 0), (13, 1, 1, 0), (5, 2, 0, 0), (8, 1, 0, 0),
    (14, 0, 0, 0), (9, 1, 0, 1), (14, 0, 0, 1), (17, 0, 0, 1), (12, 0, 0, 1),
    (16, 0, 0, 0), (17, 0, 1, 1), (15, 0, 0, 1), (16, 1, 0, 1), (9, 1, 0, 0),
    (15, 0, 0, 0), (13, 0, 0, 0), (8, 2, 0, 0), (13, 0, 1, 0), (17, 1, 0, 1),
    (19, 0, 1, 0), (14, 0, 1, 0), (19, 0, 1, 1), (17, 0, 1, 0), (13, 0, 0, 1),
    (17, 0, 0, 0), (16, 1, 0, 0), (9, 2, 0, 0), (15, 1, 0, 1), (15, 1, 0, 0),
    (18, 0, 1, 1), (18, 0, 0, 1), (19, 0, 0, 1), (17, 1, 0, 0), (19, 0, 0, 0),
    (18, 0, 1, 0), (18, 1, 0, 1), (19, 2, 0, 0), (19, 1, 0, 0), (18, 0, 0, 0),
    (19, 1, 0, 1), (18, 1, 0, 0),
)

# Pentagon base cells and the two faces on which each is clockwise offset.
PENTAGON_CW_OFFSET_FACES = {
    4: (-1, -1), 14: (2, 6), 24: (1, 5), 38: (3, 7), 49: (0, 9), 58: (4, 8),
    63: (11, 15), 72: (12, 16), 83: (10, 19), 97: (13, 17), 107: (14, 18),
    117: (-1, -1),
}

RES0_U_GNOMONIC = 0.38196601125010500003  # res-0 hexagon unit length, gnomonic
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389  # Class III turn
SQRT7 = math.sqrt(7.0)
SQRT3_2 = math.sqrt(3.0) / 2.0
EPSILON = 1e-16
MAX_RES = 15

NUM_FACES = 20
NUM_BASE_CELLS = 122

# Unit ijk vector of each digit 0-6: digit = 4*i + 2*j + k.
DIGIT_UNIT = ((0, 0, 0), (0, 0, 1), (0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1), (1, 1, 0))
# A digit after one 60-degree counter-clockwise rotation, and clockwise.
DIGIT_CCW = (0, 5, 3, 1, 6, 4, 2)
DIGIT_CW = (0, 3, 6, 2, 5, 1, 4)

# Aperture-7 and aperture-3 unit vectors (images of i, j, k).
DOWN7 = ((3, 0, 1), (1, 3, 0), (0, 1, 3))      # Class III children, ccw
DOWN7R = ((3, 1, 0), (0, 3, 1), (1, 0, 3))     # Class II children, cw
DOWN3 = ((2, 0, 1), (1, 2, 0), (0, 1, 2))
DOWN3R = ((2, 1, 0), (0, 2, 1), (1, 0, 2))
ROT60_CCW = ((1, 1, 0), (0, 1, 1), (1, 0, 1))
ROT60_CW = ((1, 0, 1), (1, 1, 0), (0, 1, 1))

# Cell vertices on the aperture-3 substrate grid, ccw from the i-axis.
HEX_VERTS_CII = ((2, 1, 0), (1, 2, 0), (0, 2, 1), (0, 1, 2), (1, 0, 2), (2, 0, 1))
HEX_VERTS_CIII = ((5, 4, 0), (1, 5, 0), (0, 5, 4), (0, 1, 5), (4, 0, 5), (5, 0, 1))

QUAD_IJ, QUAD_KI, QUAD_JK = 1, 2, 3

# numpy lookups that also accept the unused-digit marker 7
_DIGIT_UNIT8 = np.array(DIGIT_UNIT + ((0, 0, 0),))
_DIGIT_CW8 = np.array(DIGIT_CW + (7,))

_FC_LAT = np.array([c[0] for c in FACE_CENTER_GEO])
_FC_LNG = np.array([c[1] for c in FACE_CENTER_GEO])
_FC_XYZ = np.stack(
    [np.cos(_FC_LAT) * np.cos(_FC_LNG), np.cos(_FC_LAT) * np.sin(_FC_LNG), np.sin(_FC_LAT)],
    axis=1,
)
_AXIS = np.array(FACE_I_AXIS_AZIMUTH)


def is_class_iii(res):
    return np.asarray(res) % 2 == 1


def pos_angle(a):
    a = np.fmod(a, 2.0 * np.pi)
    return np.where(a < 0, a + 2.0 * np.pi, a)


def normalize(i, j, k):
    m = np.minimum(np.minimum(i, j), k)
    return i - m, j - m, k - m


def linear(i, j, k, basis):
    (a0, a1, a2), (b0, b1, b2), (c0, c1, c2) = basis
    return normalize(i * a0 + j * b0 + k * c0, i * a1 + j * b1 + k * c1, i * a2 + j * b2 + k * c2)


def ijk_to_hex2d(i, j, k):
    a = i - k
    b = j - k
    return a - 0.5 * b, b * SQRT3_2


def closest_face(lat, lng):
    """Face whose centre is nearest to each point, and the squared chord."""
    xyz = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)
    sqd = ((xyz[..., None, :] - _FC_XYZ) ** 2).sum(axis=-1)
    face = np.argmin(sqd, axis=-1)
    return face, np.take_along_axis(sqd, face[..., None], axis=-1)[..., 0]


def geo_to_hex2d(lat, lng, face, res):
    """Gnomonic hex2d coordinates of points on a given face (may lie off it)."""
    lat = np.asarray(lat, dtype=float)
    lng = np.asarray(lng, dtype=float)
    face = np.asarray(face)
    clat, clng = _FC_LAT[face], _FC_LNG[face]
    cos_r = (np.sin(clat) * np.sin(lat) + np.cos(clat) * np.cos(lat) * np.cos(lng - clng))
    r = np.arccos(np.clip(cos_r, -1.0, 1.0))
    az = np.arctan2(
        np.cos(lat) * np.sin(lng - clng),
        np.cos(clat) * np.sin(lat) - np.sin(clat) * np.cos(lat) * np.cos(lng - clng),
    )
    theta = pos_angle(_AXIS[face] - pos_angle(az))
    theta = np.where(is_class_iii(res), pos_angle(theta - AP7_ROT_RADS), theta)
    rr = np.tan(r) / RES0_U_GNOMONIC * SQRT7 ** np.asarray(res)
    x = np.where(r < EPSILON, 0.0, rr * np.cos(theta))
    y = np.where(r < EPSILON, 0.0, rr * np.sin(theta))
    return x, y


def hex2d_to_geo(x, y, face, res, substrate):
    """Inverse gnomonic projection of hex2d coordinates on a face, radians."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    face = np.asarray(face)
    res = np.asarray(res)
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    r = r * (1.0 / SQRT7) ** res
    if substrate:
        r = r / 3.0
        r = np.where(is_class_iii(res), r / SQRT7, r)
    r = np.arctan(r * RES0_U_GNOMONIC)
    if not substrate:
        theta = np.where(is_class_iii(res), pos_angle(theta + AP7_ROT_RADS), theta)
    az = pos_angle(_AXIS[face] - theta)
    clat, clng = _FC_LAT[face], _FC_LNG[face]
    sinlat = np.clip(np.sin(clat) * np.cos(r) + np.cos(clat) * np.sin(r) * np.cos(az), -1, 1)
    lat = np.arcsin(sinlat)
    coslat = np.cos(lat)
    with np.errstate(divide="ignore", invalid="ignore"):
        sinlng = np.clip(np.sin(az) * np.sin(r) / coslat, -1, 1)
        coslng = np.clip((np.cos(r) - np.sin(clat) * sinlat) / np.cos(clat) / coslat, -1, 1)
    lng = clng + np.arctan2(sinlng, coslng)
    lng = np.where(lng > np.pi, lng - 2 * np.pi, np.where(lng < -np.pi, lng + 2 * np.pi, lng))
    at_pole = np.abs(np.abs(lat) - np.pi / 2) < EPSILON
    lng = np.where(at_pole, 0.0, lng)
    centre = r < EPSILON
    return np.where(centre, clat, lat), np.where(centre, clng, lng)


# ---------------------------------------------------------------------------
# Derived tables
# ---------------------------------------------------------------------------

def _unit(lat, lng):
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)


def _derive_face_neighbors():
    """For each face and quadrant: (neighbour face, translation ijk, ccw turns).

    The neighbour across an edge is the other face holding both edge vertices.
    Unfolding it across the shared edge is a rigid motion of the lattice: the
    turn is read from the edge direction in both frames, the translation from
    one shared vertex.
    """
    corner = {"i": (2, 0, 0), "j": (0, 2, 0), "k": (0, 0, 2)}
    verts = {}
    for f in range(NUM_FACES):
        for name, ijk in corner.items():
            x, y = ijk_to_hex2d(*ijk)
            lat, lng = hex2d_to_geo(x, y, f, 0, False)
            verts[(f, name)] = _unit(lat, lng)
    quads = {QUAD_IJ: ("i", "j"), QUAD_KI: ("k", "i"), QUAD_JK: ("j", "k")}
    table = {}
    for f in range(NUM_FACES):
        for q, (a, b) in quads.items():
            va, vb = verts[(f, a)], verts[(f, b)]
            match = None
            for g in range(NUM_FACES):
                if g == f:
                    continue
                names = {}
                for name in "ijk":
                    vg = verts[(g, name)]
                    if vg @ va > 1 - 1e-12:
                        names["a"] = name
                    if vg @ vb > 1 - 1e-12:
                        names["b"] = name
                if len(names) == 2:
                    match = (g, names["a"], names["b"])
            g, ga, gb = match
            fa, fb = np.array(corner[a]), np.array(corner[b])
            pa, pb = np.array(corner[ga]), np.array(corner[gb])
            df = np.subtract(ijk_to_hex2d(*fb), ijk_to_hex2d(*fa))
            dg = np.subtract(ijk_to_hex2d(*pb), ijk_to_hex2d(*pa))
            turn = math.degrees(math.atan2(dg[1], dg[0]) - math.atan2(df[1], df[0]))
            rot = int(round(turn / 60.0)) % 6
            ri, rj, rk = fa
            for _ in range(rot):
                ri, rj, rk = linear(ri, rj, rk, ROT60_CCW)
            t = normalize(pa[0] - ri, pa[1] - rj, pa[2] - rk)
            table[(f, q)] = (g, tuple(int(v) for v in t), rot)
    return table


FACE_NEIGHBORS = _derive_face_neighbors()
ADJACENT_FACE_QUAD = {(f, g): q for (f, q), (g, _, _) in FACE_NEIGHBORS.items()}

PENTAGONS = frozenset(PENTAGON_CW_OFFSET_FACES)


def _base_cell_centers():
    lat = np.empty(NUM_BASE_CELLS)
    lng = np.empty(NUM_BASE_CELLS)
    for b, (f, i, j, k) in enumerate(BASE_CELL_HOME):
        x, y = ijk_to_hex2d(i, j, k)
        lat[b], lng[b] = hex2d_to_geo(x, y, f, 0, False)
    return lat, lng


BASE_CELL_LAT, BASE_CELL_LNG = _base_cell_centers()


def _pentagon_face_turns():
    """Frame turn from each face around a pentagon's vertex to its home face.

    Around a vertex five faces unfold with a 60-degree gap, so the turn depends
    on the way round.  Walking from a face across the first of its two edges at
    the vertex (in the order IJ, KI, JK) and composing the exact neighbour turns
    gives the grid's convention; the faces where this walk runs the other way
    are the pentagon's clockwise-offset faces.
    """
    corners = {"i": (2, 0, 0), "j": (0, 2, 0), "k": (0, 0, 2)}
    quads = ((QUAD_IJ, "ij"), (QUAD_KI, "ki"), (QUAD_JK, "jk"))

    def corner_unit(f, ijk):
        x, y = ijk_to_hex2d(*ijk)
        return _unit(*hex2d_to_geo(x, y, f, 0, False))

    turns = {}
    for b in PENTAGONS:
        home = BASE_CELL_HOME[b][0]
        vertex = corner_unit(home, corners["i"])
        at = {}
        for f in range(NUM_FACES):
            for name, ijk in corners.items():
                if corner_unit(f, ijk) @ vertex > 1 - 1e-12:
                    at[f] = name
        for start in at:
            face, prev, rot = start, None, 0
            while face != home:
                edges = [FACE_NEIGHBORS[(face, q)] for q, pair in quads if at[face] in pair]
                if prev is None:
                    step = edges[0]
                else:
                    step = next(e for e in edges if e[0] != prev)
                rot = (rot + step[2]) % 6
                prev, face = face, step[0]
            turns[(b, start)] = rot
    return turns


PENTAGON_FACE_TURNS = _pentagon_face_turns()


def _derive_face_ijk_base_cells():
    """Base cell and ccw turns for every res-0 position (face, i, j, k), i, j, k in 0-2.

    The base cell is the one whose centre is nearest the position's centre; the
    turn aligns the face's i-axis with the base cell's home-face frame, read by
    projecting a short i-axis step onto the home face.
    """
    centers = _unit(BASE_CELL_LAT, BASE_CELL_LNG)
    base = np.zeros(NUM_FACES * 27, dtype=np.int64)
    rots = np.zeros(NUM_FACES * 27, dtype=np.int64)
    for f in range(NUM_FACES):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    ni, nj, nk = normalize(i, j, k)
                    x, y = ijk_to_hex2d(ni, nj, nk)
                    lat0, lng0 = hex2d_to_geo(x, y, f, 0, False)
                    b = int(np.argmax(centers @ _unit(lat0, lng0)))
                    home = BASE_CELL_HOME[b][0]
                    lat1, lng1 = hex2d_to_geo(x + 0.05, y, f, 0, False)
                    q0 = geo_to_hex2d(lat0, lng0, home, 0)
                    q1 = geo_to_hex2d(lat1, lng1, home, 0)
                    ang = math.degrees(math.atan2(q1[1] - q0[1], q1[0] - q0[0]))
                    idx = f * 27 + i * 9 + j * 3 + k
                    base[idx] = b
                    if (b, f) in PENTAGON_FACE_TURNS:
                        rots[idx] = PENTAGON_FACE_TURNS[(b, f)]
                    else:
                        rots[idx] = int(round(ang / 60.0)) % 6
    return base, rots


FACE_IJK_BASE_CELL, FACE_IJK_CCW_ROT = _derive_face_ijk_base_cells()


def _ccw_n_table():
    table = []
    for n in range(6):
        row = list(range(7))
        for _ in range(n):
            row = [DIGIT_CCW[d] for d in row]
        table.extend(row)
    return table


# digit after n ccw turns, at index 7 * n + digit
CCW_N = _ccw_n_table()


def _pentagon_net_turns_table():
    """Net ccw turns of a pentagon base cell's digits, by (cw face, turns, leading digit).

    Pentagon base cells have no K-axis sub-sequence.  A leading K digit is
    first turned away (clockwise on the cell's clockwise-offset faces), then
    each of the ``turns`` ccw turns that lands on a leading K turns once more.
    Every turn applies to all digits alike, so the result is one net turn that
    depends only on the leading non-zero digit.
    """
    table = []
    for cw in (0, 1):
        for turns in range(6):
            for lead in range(7):
                net, d = 0, lead
                if d == 1:
                    net, d = (-1, DIGIT_CW[d]) if cw else (1, DIGIT_CCW[d])
                for _ in range(turns):
                    d, net = DIGIT_CCW[d], net + 1
                    if d == 1:
                        d, net = DIGIT_CCW[d], net + 1
                table.append(net % 6)
    return table


PENTAGON_NET_TURNS = _pentagon_net_turns_table()


_CCW_N_ARR = np.array(CCW_N, dtype=np.int64)
_PENTAGON_NET_TURNS_ARR = np.array(PENTAGON_NET_TURNS, dtype=np.int64)
_IS_PENTAGON_ARR = np.array([b in PENTAGONS for b in range(NUM_BASE_CELLS)])
_PENT_CW_FACES = np.array([PENTAGON_CW_OFFSET_FACES.get(b, (-1, -1)) for b in range(NUM_BASE_CELLS)],
                          dtype=np.int64)


def _spark_pmod(a, n):
    """Positive remainder as Spark's ``pmod`` computes it for doubles."""
    r = np.fmod(a, n)
    return np.where(r < 0, np.fmod(r + n, n), r)


def _round_div7(x):
    """round(x / 7) for integer x; x / 7 never ends in exactly .5."""
    return (x * 2 + 7) // 14


def points_to_cells(lat_deg, lng_deg, res):
    """H3 id (int64) of the cell holding each point, and a validity mask.

    Vectorised over numpy arrays of degrees.  Points that are NaN, infinite or
    off the globe are invalid.  Steps: nearest icosahedron face, gnomonic hex2d
    coordinates on that face, ijk at ``res``, then one digit per level while
    climbing to resolution 0, and finally the base cell with its rotation.
    """
    lat_deg = np.asarray(lat_deg, dtype=float)
    lng_deg = np.asarray(lng_deg, dtype=float)
    ok = np.isfinite(lat_deg) & np.isfinite(lng_deg) & (np.abs(lat_deg) <= 90)
    lat = np.radians(np.where(ok, lat_deg, 0.0))
    lng = np.radians(np.where(ok, lng_deg, 0.0))
    xyz = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)
    dots = xyz @ _FC_XYZ.T
    face = np.argmax(dots, axis=-1)
    cos_r = np.take_along_axis(dots, face[:, None], axis=-1)[:, 0]
    clat, clng, axis = _FC_LAT[face], _FC_LNG[face], _AXIS[face]
    az = np.arctan2(np.cos(lat) * np.sin(lng - clng),
                    np.cos(clat) * np.sin(lat) - np.sin(clat) * np.cos(lat) * np.cos(lng - clng))
    two_pi = 2 * math.pi
    theta = _spark_pmod(axis - _spark_pmod(az, two_pi), two_pi)
    if res % 2 == 1:
        theta = _spark_pmod(theta - AP7_ROT_RADS, two_pi)
    r = np.arccos(np.clip(cos_r, -1.0, 1.0))
    scale = (1.0 / RES0_U_GNOMONIC) * SQRT7 ** res
    centre = r < EPSILON
    hx = np.where(centre, 0.0, np.tan(r) * scale * np.cos(theta))
    hy = np.where(centre, 0.0, np.tan(r) * scale * np.sin(theta))
    # hex2d -> ijk: quantise in the first sextant, then fold back
    x2 = np.abs(hy) / (math.sqrt(3) / 2)
    x1 = np.abs(hx) + x2 / 2
    m1, m2 = np.floor(x1), np.floor(x2)
    r1, r2 = x1 - m1, x2 - m2
    qi = np.where(r1 < 0.5,
                  np.where(r1 < 1.0 / 3, m1, m1 + ((1.0 - r1 <= r2) & (r2 < 2.0 * r1))),
                  np.where(r1 < 2.0 / 3, m1 + ~((2.0 * r1 - 1.0 < r2) & (r2 < 1.0 - r1)), m1 + 1))
    qj = np.where(r1 < 0.5,
                  np.where(r1 < 1.0 / 3, m2 + (r2 >= (1.0 + r1) / 2.0), m2 + (r2 >= 1.0 - r1)),
                  np.where(r1 < 2.0 / 3, m2 + (r2 >= 1.0 - r1), m2 + (r2 >= r1 / 2.0)))
    qi, qj = qi.astype(np.int64), qj.astype(np.int64)
    fi = np.where(hx < 0, qj - qi, qi)
    ui = np.where(hy < 0, fi - qj, fi)
    uj = np.where(hy < 0, -qj, qj)
    i, j, k = normalize(ui, uj, np.zeros_like(ui))
    digits = {}
    for level in range(res, 0, -1):
        a, b = i - k, j - k
        if level % 2 == 1:
            pi, pj, basis = _round_div7(a * 3 - b), _round_div7(a + b * 2), DOWN7
        else:
            pi, pj, basis = _round_div7(a * 2 + b), _round_div7(b * 3 - a), DOWN7R
        pi, pj, pk = normalize(pi, pj, np.zeros_like(pi))
        (a0, a1, a2), (b0, b1, b2), (c0, c1, c2) = basis
        ci, cj, ck = pi * a0 + pj * b0 + pk * c0, pi * a1 + pj * b1 + pk * c1, pi * a2 + pj * b2 + pk * c2
        di, dj, dk = normalize(i - ci, j - cj, k - ck)
        digits[level] = di * 4 + dj * 2 + dk
        i, j, k = pi, pj, pk
    ok &= (i <= 2) & (j <= 2) & (k <= 2)
    idx = np.where(ok, face * 27 + i * 9 + j * 3 + k, 0)
    base = FACE_IJK_BASE_CELL[idx]
    net = FACE_IJK_CCW_ROT[idx]
    if res > 0:
        lead = np.zeros_like(base)
        for level in range(res, 0, -1):
            lead = np.where(digits[level] != 0, digits[level], lead)
        cw1, cw2 = _PENT_CW_FACES[base, 0], _PENT_CW_FACES[base, 1]
        is_cw = ((cw1 == face) | (cw2 == face)).astype(np.int64)
        pent_net = _PENTAGON_NET_TURNS_ARR[is_cw * 42 + net * 7 + lead]
        net = np.where(_IS_PENTAGON_ARR[base], pent_net, net)
    h = np.full(base.shape, (1 << 59) | (res << 52), dtype=np.int64) + base.astype(np.int64) * (1 << 45)
    for level in range(1, res + 1):
        h += _CCW_N_ARR[net * 7 + digits[level]] << (3 * (15 - level))
    h += sum(7 << (3 * (15 - lv)) for lv in range(res + 1, 16))
    return np.where(ok, h, 0), ok


def cells_for_points(lat: pd.Series, lng: pd.Series, res: int) -> pd.Series:
    """Nullable int64 cell ids for a batch of points in degrees."""
    la = lat.to_numpy(dtype=float, na_value=np.nan)
    lo = lng.to_numpy(dtype=float, na_value=np.nan)
    h, ok = points_to_cells(la, lo, res)
    return pd.Series(pd.array(h, dtype="Int64")).mask(~ok)


# ---------------------------------------------------------------------------
# Cell decoding and outlines (vectorised over numpy arrays of cell ids)
# ---------------------------------------------------------------------------

def _max_dim(res):
    return 2 * 7 ** (np.asarray(res) // 2)


def _unit_scale(res):
    return 7 ** (np.asarray(res) // 2)


_NB_FACE = np.zeros((NUM_FACES, 4), dtype=np.int64)
_NB_TRANS = np.zeros((NUM_FACES, 4, 3), dtype=np.int64)
_NB_ROT = np.zeros((NUM_FACES, 4), dtype=np.int64)
for (_f, _q), (_g, _t, _r) in FACE_NEIGHBORS.items():
    _NB_FACE[_f, _q] = _g
    _NB_TRANS[_f, _q] = _t
    _NB_ROT[_f, _q] = _r
for _f in range(NUM_FACES):
    _NB_FACE[_f, 0] = _f


def _rotate_ccw_n(i, j, k, n):
    for step in range(5):
        ri, rj, rk = linear(i, j, k, ROT60_CCW)
        do = n > step
        i, j, k = np.where(do, ri, i), np.where(do, rj, j), np.where(do, rk, k)
    return i, j, k


def adjust_overage(face, i, j, k, res, pent_leading4, substrate):
    """Move coordinates lying past a face edge onto the neighbouring face.

    Returns (face, i, j, k, overage) with overage 0 none, 1 on a face edge
    (substrate grids only), 2 moved to a new face.
    """
    max_dim = _max_dim(res) * (3 if substrate else 1)
    total = i + j + k
    over = total > max_dim
    quad = np.where(k > 0, np.where(j > 0, QUAD_JK, QUAD_KI), QUAD_IJ)
    # pentagon with leading digit 4: turn about the pentagon centre first
    fix = over & pent_leading4 & (k > 0) & (j <= 0)
    ti, tj, tk = linear(i - max_dim, j, k, ROT60_CW)
    oi, oj, ok = normalize(ti + max_dim, tj, tk)
    i, j, k = np.where(fix, oi, i), np.where(fix, oj, j), np.where(fix, ok, k)
    nface = _NB_FACE[face, quad]
    rot = _NB_ROT[face, quad]
    ri, rj, rk = _rotate_ccw_n(i, j, k, rot)
    scale = _unit_scale(res) * (3 if substrate else 1)
    trans = _NB_TRANS[face, quad]
    ri, rj, rk = normalize(ri + trans[..., 0] * scale, rj + trans[..., 1] * scale,
                           rk + trans[..., 2] * scale)
    face = np.where(over, nface, face)
    i, j, k = np.where(over, ri, i), np.where(over, rj, j), np.where(over, rk, k)
    overage = np.where(over, 2, 0)
    if substrate:
        overage = np.where((i + j + k) == max_dim, 1, overage)
    return face, i, j, k, overage


def decode_cells(cells):
    """Split 64-bit cell ids into resolution, base cell and digit array."""
    h = np.asarray(cells, dtype=np.int64).astype(np.uint64)
    res = ((h >> np.uint64(52)) & np.uint64(15)).astype(np.int64)
    base = ((h >> np.uint64(45)) & np.uint64(127)).astype(np.int64)
    digits = np.stack(
        [((h >> np.uint64(3 * (15 - r))) & np.uint64(7)).astype(np.int64) for r in range(1, 16)],
        axis=-1,
    )
    return res, base, digits


def _leading_digit(digits, res):
    lead = np.zeros(digits.shape[0], dtype=np.int64)
    found = np.zeros(digits.shape[0], dtype=bool)
    for r in range(MAX_RES):
        d = digits[:, r]
        take = ~found & (r < res) & (d != 0)
        lead = np.where(take, d, lead)
        found |= take
    return lead


def cells_to_face_ijk(cells):
    """Face and ijk (at the cell's resolution) of each cell centre."""
    res, base, digits = decode_cells(cells)
    n = res.shape[0]
    pent = np.isin(base, list(PENTAGONS))
    lead = _leading_digit(digits, res)
    # pentagon sub-sequence 5 is stored rotated one step
    rot5 = pent & (lead == 5)
    digits = np.where(rot5[:, None], _DIGIT_CW8[digits], digits)
    lead = _leading_digit(digits, res)
    home = np.array(BASE_CELL_HOME)[base]
    face = home[:, 0].copy()
    i, j, k = home[:, 1].copy(), home[:, 2].copy(), home[:, 3].copy()
    possible = pent | ~((res == 0) | ((i == 0) & (j == 0) & (k == 0)))
    for r in range(1, MAX_RES + 1):
        active = r <= res
        basis = DOWN7 if r % 2 == 1 else DOWN7R
        ci, cj, ck = linear(i, j, k, basis)
        u = _DIGIT_UNIT8[digits[:, r - 1]]
        ci, cj, ck = normalize(ci + u[:, 0], cj + u[:, 1], ck + u[:, 2])
        i, j, k = np.where(active, ci, i), np.where(active, cj, j), np.where(active, ck, k)
    c3 = is_class_iii(res)
    di, dj, dk = linear(i, j, k, DOWN7R)
    ai, aj, ak = np.where(c3, di, i), np.where(c3, dj, j), np.where(c3, dk, k)
    ares = np.where(c3, res + 1, res)
    nface, ni, nj, nk, over = adjust_overage(face, ai, aj, ak, ares, pent & (lead == 4), False)
    moved = possible & (over > 0)
    again = pent & moved
    for _ in range(4):
        f2, i2, j2, k2, o2 = adjust_overage(nface, ni, nj, nk, ares, np.zeros(n, bool), False)
        nface = np.where(again, f2, nface)
        ni, nj, nk = np.where(again, i2, ni), np.where(again, j2, nj), np.where(again, k2, nk)
        again = again & (o2 > 0)
    ui, uj, uk = _up7r(ni, nj, nk)
    ri, rj, rk = np.where(c3, ui, ni), np.where(c3, uj, nj), np.where(c3, uk, nk)
    face = np.where(moved, nface, face)
    i, j, k = np.where(moved, ri, i), np.where(moved, rj, j), np.where(moved, rk, k)
    return face, i, j, k, res, pent


def cell_centres(cells):
    """Latitudes and longitudes of cell centres, degrees."""
    face, i, j, k, res, _ = cells_to_face_ijk(cells)
    lat, lng = hex2d_to_geo(*ijk_to_hex2d(i, j, k), face, res, False)
    return np.degrees(lat), np.degrees(lng)


def _round_away(x):
    return np.where(x >= 0, np.floor(x + 0.5), -np.floor(-x + 0.5)).astype(np.int64)


def _up7r(i, j, k):
    a, b = i - k, j - k
    return normalize(_round_away((2 * a + b) / 7.0), _round_away((3 * b - a) / 7.0), 0 * a)


def _intersect(p0, p1, p2, p3):
    """Intersection of line p0-p1 with line p2-p3 (2-d arrays of shape (n, 2))."""
    s1 = p1 - p0
    s2 = p3 - p2
    den = -s2[:, 0] * s1[:, 1] + s1[:, 0] * s2[:, 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (s2[:, 0] * (p0[:, 1] - p2[:, 1]) - s2[:, 1] * (p0[:, 0] - p2[:, 0])) / den
    return p0 + t[:, None] * s1


def _substrate_vertex(face, vi, vj, vk, adj_res, pent):
    """Adjust one substrate vertex onto the face that holds it."""
    n = face.shape[0]
    no = np.zeros(n, bool)
    f2, i2, j2, k2, over = adjust_overage(face, vi, vj, vk, adj_res, no, True)
    again = pent & (over == 2)
    for _ in range(4):
        f3, i3, j3, k3, o3 = adjust_overage(f2, i2, j2, k2, adj_res, no, True)
        f2 = np.where(again, f3, f2)
        i2, j2, k2 = np.where(again, i3, i2), np.where(again, j3, j2), np.where(again, k3, k2)
        over = np.where(again, o3, over)
        again = again & (o3 == 2)
    return f2, i2, j2, k2, over


def cell_boundaries(cells):
    """Outline of each cell as a list of (lat, lng) degree pairs, ccw, unclosed.

    Hexagons have 6 vertices and pentagons 5.  A Class III (odd resolution)
    hexagon whose edge crosses an icosahedron edge also gets the crossing point,
    since each side of that edge is projected from its own face.
    """
    cells = np.asarray(cells, dtype=np.int64)
    n = cells.shape[0]
    face, i, j, k, res, pent_base = cells_to_face_ijk(cells)
    _, _, digits = decode_cells(cells)
    # only the centre cell of a pentagon base cell is itself a pentagon
    pent = pent_base & (_leading_digit(digits, res) == 0)
    c3 = is_class_iii(res)
    ci, cj, ck = linear(i, j, k, DOWN3)
    ci, cj, ck = linear(ci, cj, ck, DOWN3R)
    di, dj, dk = linear(ci, cj, ck, DOWN7R)
    ci, cj, ck = np.where(c3, di, ci), np.where(c3, dj, cj), np.where(c3, dk, ck)
    adj_res = np.where(c3, res + 1, res)
    offsets = np.where(c3[:, None, None], np.array(HEX_VERTS_CIII)[None], np.array(HEX_VERTS_CII)[None])
    raw = [normalize(ci + offsets[:, v, 0], cj + offsets[:, v, 1], ck + offsets[:, v, 2]) for v in range(6)]
    raw2d = [np.stack(ijk_to_hex2d(*raw[v]), axis=1) for v in range(6)]
    max_dim = _max_dim(adj_res).astype(float)
    out = [[] for _ in range(n)]
    last_face = np.full(n, -1)
    last_over = np.zeros(n, dtype=np.int64)
    for vert in range(7):
        v = vert % 6
        f2, i2, j2, k2, over = _substrate_vertex(face, *raw[v], adj_res, pent)
        if vert > 0:
            cross = c3 & ~pent & (f2 != last_face) & (last_over != 1)
            if cross.any():
                p0, p1 = raw2d[(v + 5) % 6], raw2d[v]
                face2 = np.where(last_face == face, f2, last_face)
                quad = np.array([ADJACENT_FACE_QUAD.get((int(a), int(b)), QUAD_KI)
                                 for a, b in zip(face, face2)])
                corner0 = np.stack([3.0 * max_dim, 0.0 * max_dim], axis=1)
                corner1 = np.stack([-1.5 * max_dim, 3.0 * SQRT3_2 * max_dim], axis=1)
                corner2 = np.stack([-1.5 * max_dim, -3.0 * SQRT3_2 * max_dim], axis=1)
                is_ij = (quad == QUAD_IJ)[:, None]
                is_jk = (quad == QUAD_JK)[:, None]
                e0 = np.where(is_ij, corner0, np.where(is_jk, corner1, corner2))
                e1 = np.where(is_ij, corner1, np.where(is_jk, corner2, corner0))
                inter = _intersect(p0, p1, e0, e1)
                at_vertex = ((np.abs(inter - p0).max(axis=1) < 1e-9)
                             | (np.abs(inter - p1).max(axis=1) < 1e-9))
                glat, glng = hex2d_to_geo(inter[:, 0], inter[:, 1], face, adj_res, True)
                for row in np.nonzero(cross & ~at_vertex)[0]:
                    out[row].append((math.degrees(glat[row]), math.degrees(glng[row])))
        if vert < 6:
            x, y = ijk_to_hex2d(i2, j2, k2)
            glat, glng = hex2d_to_geo(x, y, f2, adj_res, True)
            keep = ~pent | (v < 5)
            for row in np.nonzero(keep)[0]:
                out[row].append((math.degrees(glat[row]), math.degrees(glng[row])))
        last_face = f2
        last_over = over
    return out


def rings_for_cells(cells: pd.Series) -> pd.Series:
    """Closed outline rings [[lng, lat], ...] in degrees for a batch of cell ids."""
    out = [None] * len(cells)
    valid = cells.notna().to_numpy()
    if valid.any():
        rings = cell_boundaries(cells[valid].astype("int64").to_numpy())
        positions = np.nonzero(valid)[0]
        for at, ring in zip(positions, rings):
            pts = [[lng, lat] for lat, lng in ring]
            out[int(at)] = pts + [pts[0]]
    return pd.Series(out, dtype=object)
