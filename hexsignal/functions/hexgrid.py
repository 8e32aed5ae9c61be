"""H3 cell functions as Spark column expressions.

``with_cell_ids`` assigns every point its H3 cell with a vectorised numpy
encoder over Arrow batches.  ``with_cell_ids_jvm`` computes the same ids with
built-in Spark expressions only (trigonometry, integer arithmetic and literal
lookup arrays), split into a chain of ``select`` stages that each refer to the
previous stage's columns by name, which keeps the expression trees small.

Cell outlines are needed once per distinct cell rather than per reading; they
run as an Arrow-batched pandas UDF over the numpy geometry in
:mod:`hexsignal.functions.icosa`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsignal.functions import icosa as I

DEFAULT_RESOLUTION = 10


def _sql_literal(v) -> str:
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    if isinstance(v, (float, np.floating)):
        return repr(float(v)) + "D"
    return str(int(v))


def _pick(values, index: str) -> str:
    """SQL text for values[index], a literal list indexed by a 0-based expression."""
    arr = "array(" + ", ".join(_sql_literal(v) for v in values) + ")"
    return f"try_element_at({arr}, CAST({index} AS INT) + 1)"


def _norm(i: str, j: str, k: str):
    m = f"least({i}, {j}, {k})"
    return f"({i}) - {m}", f"({j}) - {m}", f"({k}) - {m}"


def _round_div7(x: str) -> str:
    """round(x / 7) for integer x; x / 7 never ends in exactly .5."""
    return f"floor((({x}) * 2 + 7) / 14)"


_CCW_N = I.CCW_N
_PENTAGON_NET_TURNS = I.PENTAGON_NET_TURNS
_IS_PENTAGON = [b in I.PENTAGONS for b in range(I.NUM_BASE_CELLS)]
_CW_FACE_1 = [I.PENTAGON_CW_OFFSET_FACES.get(b, (-1, -1))[0] for b in range(I.NUM_BASE_CELLS)]
_CW_FACE_2 = [I.PENTAGON_CW_OFFSET_FACES.get(b, (-1, -1))[1] for b in range(I.NUM_BASE_CELLS)]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_cell_ids_jvm(
    df: DataFrame,
    lat: str = "latitude",
    lng: str = "longitude",
    out: str = "h3_index",
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Add the 64-bit H3 id of the cell containing (lat, lng) in degrees, using
    built-in expressions only (no Python worker).

    Gives the same ids as :func:`with_cell_ids`.  The generated code is large,
    so each executor JVM pays a JIT warm-up that makes it slower than the
    Arrow path on CPython executors; it suits clusters without Python workers.
    Points that are NULL, not finite or off the globe get NULL.  Each stage is
    one ``selectExpr`` that keeps the input columns plus only the working
    columns still needed, so the plan stays narrow enough for whole-stage code
    generation and is built with one call per stage.
    """
    if not 0 <= resolution <= I.MAX_RES:
        raise ValueError(f"resolution must be 0-15, got {resolution}")
    keep = [_quote(c) for c in df.columns]

    def stage(frame, carried, **exprs):
        return frame.selectExpr(*keep, *[f"_h3_{c}" for c in carried],
                                *[f"{e} AS _h3_{n}" for n, e in exprs.items()])

    la, lo = _quote(lat), _quote(lng)
    ok = (f"{la} IS NOT NULL AND {lo} IS NOT NULL AND NOT isnan({la}) AND NOT isnan({lo})"
          f" AND abs({la}) <= 90 AND abs({lo}) < double('inf')")
    s = stage(df, [], lat=f"CASE WHEN {ok} THEN radians({la}) END",
              lng=f"CASE WHEN {ok} THEN radians({lo}) END")
    s = stage(s, ["lat", "lng"], x="cos(_h3_lat) * cos(_h3_lng)",
              y="cos(_h3_lat) * sin(_h3_lng)", z="sin(_h3_lat)")
    # nearest icosahedron face: largest dot product with a face centre, lowest face on ties
    nearest = "greatest(" + ", ".join(
        f"named_struct('dot', _h3_x * {c[0]!r}D + _h3_y * {c[1]!r}D + _h3_z * {c[2]!r}D, 'nf', {-f})"
        for f, c in enumerate(I._FC_XYZ.tolist())) + ")"
    s = stage(s, ["lat", "lng"], near=nearest)
    s = stage(s, ["lat", "lng"], face="-_h3_near.nf", cos_r="_h3_near.dot")
    clat = _pick([c[0] for c in I.FACE_CENTER_GEO], "_h3_face")
    clng = _pick([c[1] for c in I.FACE_CENTER_GEO], "_h3_face")
    axis = _pick(I.FACE_I_AXIS_AZIMUTH, "_h3_face")
    s = stage(s, ["lat", "lng", "face"], cos_r="_h3_cos_r", clat=clat, clng=clng, axis=axis)
    az = ("atan2(cos(_h3_lat) * sin(_h3_lng - _h3_clng), cos(_h3_clat) * sin(_h3_lat)"
          " - sin(_h3_clat) * cos(_h3_lat) * cos(_h3_lng - _h3_clng))")
    two_pi = repr(2 * math.pi) + "D"
    theta = f"pmod(_h3_axis - pmod({az}, {two_pi}), {two_pi})"
    if resolution % 2 == 1:
        theta = f"pmod({theta} - {I.AP7_ROT_RADS!r}D, {two_pi})"
    r = "acos(least(1.0D, greatest(-1.0D, _h3_cos_r)))"
    s = stage(s, ["face"], r=r, theta=theta)
    scale = repr((1.0 / I.RES0_U_GNOMONIC) * I.SQRT7 ** resolution) + "D"
    s = stage(s, ["face"],
              hx=f"CASE WHEN _h3_r < 1e-16D THEN 0.0D ELSE tan(_h3_r) * {scale} * cos(_h3_theta) END",
              hy=f"CASE WHEN _h3_r < 1e-16D THEN 0.0D ELSE tan(_h3_r) * {scale} * sin(_h3_theta) END")
    # hex2d -> ijk: quantise in the first sextant, then fold back
    s = stage(s, ["face", "hx", "hy"], x2=f"abs(_h3_hy) / {math.sqrt(3) / 2!r}D")
    s = stage(s, ["face", "hx", "hy", "x2"], x1="abs(_h3_hx) + _h3_x2 / 2")
    s = stage(s, ["face", "hx", "hy"], m1="floor(_h3_x1)", m2="floor(_h3_x2)",
              r1="_h3_x1 - floor(_h3_x1)", r2="_h3_x2 - floor(_h3_x2)")
    qi = ("CASE WHEN _h3_r1 < 0.5D THEN"
          "  CASE WHEN _h3_r1 < 1.0D / 3 THEN _h3_m1"
          "  ELSE _h3_m1 + CASE WHEN (1.0D - _h3_r1) <= _h3_r2 AND _h3_r2 < 2.0D * _h3_r1 THEN 1 ELSE 0 END END"
          " ELSE"
          "  CASE WHEN _h3_r1 < 2.0D / 3"
          "  THEN _h3_m1 + CASE WHEN (2.0D * _h3_r1 - 1.0D) < _h3_r2 AND _h3_r2 < (1.0D - _h3_r1) THEN 0 ELSE 1 END"
          "  ELSE _h3_m1 + 1 END END")
    qj = ("CASE WHEN _h3_r1 < 0.5D THEN"
          "  CASE WHEN _h3_r1 < 1.0D / 3"
          "  THEN _h3_m2 + CASE WHEN _h3_r2 < (1.0D + _h3_r1) / 2.0D THEN 0 ELSE 1 END"
          "  ELSE _h3_m2 + CASE WHEN _h3_r2 < (1.0D - _h3_r1) THEN 0 ELSE 1 END END"
          " ELSE"
          "  CASE WHEN _h3_r1 < 2.0D / 3"
          "  THEN _h3_m2 + CASE WHEN _h3_r2 < (1.0D - _h3_r1) THEN 0 ELSE 1 END"
          "  ELSE _h3_m2 + CASE WHEN _h3_r2 < _h3_r1 / 2.0D THEN 0 ELSE 1 END END END")
    s = stage(s, ["face", "hx", "hy"], qi=qi, qj=qj)
    s = stage(s, ["face", "hy", "qj"], fi="CASE WHEN _h3_hx < 0 THEN _h3_qj - _h3_qi ELSE _h3_qi END")
    s = stage(s, ["face"],
              ui="CASE WHEN _h3_hy < 0 THEN _h3_fi - _h3_qj ELSE _h3_fi END",
              uj="CASE WHEN _h3_hy < 0 THEN -_h3_qj ELSE _h3_qj END")
    ni, nj, nk = _norm("_h3_ui", "_h3_uj", "0")
    s = stage(s, ["face"], i=ni, j=nj, k=nk)
    # climb to resolution 0, reading one digit per level
    done = []
    for level in range(resolution, 0, -1):
        a, b = "(_h3_i - _h3_k)", "(_h3_j - _h3_k)"
        if level % 2 == 1:
            pi, pj = _round_div7(f"{a} * 3 - {b}"), _round_div7(f"{a} + {b} * 2")
            basis = I.DOWN7
        else:
            pi, pj = _round_div7(f"{a} * 2 + {b}"), _round_div7(f"{b} * 3 - {a}")
            basis = I.DOWN7R
        s = stage(s, ["face", "i", "j", "k"] + done, ai=pi, aj=pj)
        pi_, pj_, pk_ = _norm("_h3_ai", "_h3_aj", "0")
        s = stage(s, ["face", "i", "j", "k"] + done, pi=pi_, pj=pj_, pk=pk_)
        (a0, a1, a2), (b0, b1, b2), (c0, c1, c2) = basis
        s = stage(s, ["face", "i", "j", "k", "pi", "pj", "pk"] + done,
                  ci=f"_h3_pi * {a0} + _h3_pj * {b0} + _h3_pk * {c0}",
                  cj=f"_h3_pi * {a1} + _h3_pj * {b1} + _h3_pk * {c1}",
                  ck=f"_h3_pi * {a2} + _h3_pj * {b2} + _h3_pk * {c2}")
        # difference from the parent's centre child, normalised, is a unit digit
        s = stage(s, ["face", "pi", "pj", "pk"] + done,
                  ei="_h3_i - _h3_ci", ej="_h3_j - _h3_cj", ek="_h3_k - _h3_ck")
        di, dj, dk = _norm("_h3_ei", "_h3_ej", "_h3_ek")
        s = stage(s, ["face"] + done, i="_h3_pi", j="_h3_pj", k="_h3_pk",
                  **{f"d{level}": f"CAST(({di}) * 4 + ({dj}) * 2 + ({dk}) AS INT)"})
        done.append(f"d{level}")
    idx = "CASE WHEN _h3_i <= 2 AND _h3_j <= 2 AND _h3_k <= 2 THEN _h3_face * 27 + _h3_i * 9 + _h3_j * 3 + _h3_k END"
    s = stage(s, ["face"] + done,
              base=_pick([int(v) for v in I.FACE_IJK_BASE_CELL], idx),
              rot=_pick([int(v) for v in I.FACE_IJK_CCW_ROT], idx))
    if done:
        lead = "coalesce(" + ", ".join(
            f"CASE WHEN _h3_d{lv} <> 0 THEN _h3_d{lv} END" for lv in range(1, resolution + 1)) + ", 0)"
        is_cw = (f"CASE WHEN {_pick(_CW_FACE_1, '_h3_base')} = _h3_face"
                 f" OR {_pick(_CW_FACE_2, '_h3_base')} = _h3_face THEN 1 ELSE 0 END")
        s = stage(s, ["base", "face", "rot"] + done, lead=lead, pent=_pick(_IS_PENTAGON, "_h3_base"))
        net = (f"CASE WHEN _h3_pent THEN {_pick(_PENTAGON_NET_TURNS, f'({is_cw}) * 42 + _h3_rot * 7 + _h3_lead')}"
               " ELSE _h3_rot END")
        s = stage(s, ["base"] + done, net=net)
    parts = [f"{(1 << 59) | (resolution << 52)}L", "CAST(_h3_base AS BIGINT) * 35184372088832L"]
    for lv in range(1, resolution + 1):
        d = _pick(_CCW_N, f"_h3_net * 7 + _h3_d{lv}")
        parts.append(f"CAST({d} AS BIGINT) * {1 << (3 * (15 - lv))}L")
    unused = sum(7 << (3 * (15 - lv)) for lv in range(resolution + 1, 16))
    parts.append(f"{unused}L")
    packed = f"CASE WHEN _h3_base IS NOT NULL THEN " + " + ".join(parts) + " END"
    return s.selectExpr(*keep, f"{packed} AS {_quote(out)}")


def _cell_udf(resolution: int):
    def cells(lat: pd.Series, lng: pd.Series) -> pd.Series:
        return I.cells_for_points(lat, lng, resolution)
    return F.pandas_udf(cells, T.LongType())


def with_cell_ids(
    df: DataFrame,
    lat: str = "latitude",
    lng: str = "longitude",
    out: str = "h3_index",
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Add the 64-bit H3 id of the cell containing (lat, lng) in degrees.

    Runs the vectorised numpy encoder over Arrow batches, a few microseconds per
    point and no shuffle.  Points that are NULL, not finite or off the globe get
    NULL.
    """
    if not 0 <= resolution <= I.MAX_RES:
        raise ValueError(f"resolution must be 0-15, got {resolution}")
    cell = _cell_udf(resolution)(F.col(lat).cast("double"), F.col(lng).cast("double"))
    return df.withColumn(out, cell)


def cell_id_to_hex(col) -> Column:
    """Lower-case hexadecimal text of a cell id, no prefix or leading zeros."""
    return F.lower(F.hex(F.col(col) if isinstance(col, str) else col))


_HEX_ID = r"^[0-9a-f]{1,16}$"


def parse_cell_hex(col) -> Column:
    """64-bit id from hexadecimal text; NULL for anything that is not 1-16 hex
    digits below 2^63.  Surrounding white space and case are ignored and a 0x
    prefix is accepted.  The value never passes through a floating-point type.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    text = F.when(text.startswith("0x"), F.substring(text, 3, 1 << 20)).otherwise(text)
    body = F.regexp_replace(text, r"^0+(?=.)", "")
    fits = (F.length(body) < 16) | ((F.length(body) == 16) & (F.substring(body, 1, 1) < "8"))
    valid = text.rlike(_HEX_ID) & fits
    return F.when(valid, F.conv(body, 16, 10).cast("long"))


RING_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))


# Python workers receive the numpy geometry by value, so executors need no
# copy of this package to compute outlines.
cloudpickle.register_pickle_by_value(I)

cell_ring = F.pandas_udf(I.rings_for_cells, RING_TYPE)
cell_ring.__doc__ = "Closed outline ring of each cell as [[lng, lat], ...] in degrees."


def cell_geojson(col) -> Column:
    """GeoJSON Polygon text of a cell's outline, longitude first."""
    c = F.col(col) if isinstance(col, str) else col
    ring = cell_ring(c)
    return F.when(ring.isNotNull(), F.to_json(F.struct(
        F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates"))))
