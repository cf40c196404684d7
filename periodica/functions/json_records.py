"""Record search inside JSON replies of unknown shape.

Spark's JSON functions address fixed paths; finding "the first observation list,
wherever it sits" needs a walk of the whole document, so this is the one step that runs
in Python. It runs once per reply, Arrow-batched through ``mapInArrow``, and returns the
located records as compact key/value arrays so that everything after it stays in the JVM.

Search rule, from the document root, in document order (depth first, pre-order):

* at an object: a list under the key ``observations`` is the answer; if that list is
  empty the object is closed (its other members are not searched), otherwise the
  object's values are searched in order;
* at a list: the list is the answer when its first element is an object with a key
  containing ``period`` (any case); otherwise its elements are searched in order;
* empty lists are never the answer.

The reply's unit is the ``unit_eng`` text of the first object, in document order, that
holds both ``unit_eng`` and ``observations``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so that
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TYPE = T.StructType([
    T.StructField("k", T.ArrayType(T.StringType())),
    T.StructField("v", T.ArrayType(T.StringType())),
])

LOCATED_FIELDS = [
    T.StructField("n_records", T.IntegerType()),
    T.StructField("records", T.ArrayType(RECORD_TYPE)),
    T.StructField("reply_unit", T.StringType()),
]

_ARROW_RECORD = pa.struct([("k", pa.list_(pa.string())), ("v", pa.list_(pa.string()))])

TEXT_AT_ONCE = 1 << 20  # bytes of reply text searched at once; parsed replies take many times their text


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _load(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def _as_text(value) -> str | None:
    """Text of a JSON value: strings unquoted, numbers as written, nested values as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _dump(value)


def _dump(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, list):
        return "[" + ",".join(_dump(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v)
                          for k, v in value.items()) + "}"


def _has_period_key(node) -> bool:
    return isinstance(node, dict) and any("period" in key.lower() for key in node)


def find_record_list(root) -> list | None:
    """The located record list of a parsed document, or None (iterative, no recursion limit)."""
    pending = [root]
    while pending:
        node = pending.pop()
        if isinstance(node, dict):
            candidate = node.get("observations")
            if isinstance(candidate, list):
                if candidate:
                    return candidate
                continue
            pending.extend(reversed(list(node.values())))
        elif isinstance(node, list) and node:
            if _has_period_key(node[0]):
                return node
            pending.extend(reversed(node))
    return None


def find_reply_unit(root) -> str | None:
    """``unit_eng`` of the first object (document order) holding it and ``observations``."""
    pending = [root]
    while pending:
        node = pending.pop()
        if isinstance(node, dict):
            if "unit_eng" in node and "observations" in node:
                return _as_text(node["unit_eng"])
            pending.extend(reversed(list(node.values())))
        elif isinstance(node, list):
            pending.extend(reversed(node))
    return None


def _record(element) -> dict:
    if not isinstance(element, dict):
        return {"k": None, "v": None}
    return {"k": list(element.keys()), "v": [_as_text(v) for v in element.values()]}


def locate_body(body: str | None) -> tuple[int | None, list | None, str | None]:
    """(record count, records, reply unit) of one reply body; Nones when not found."""
    if body is None:
        return None, None, None
    try:
        doc = _load(body)
    except (ValueError, RecursionError):
        return None, None, None
    found = find_record_list(doc)
    unit = find_reply_unit(doc)
    if found is None:
        return None, None, unit
    return len(found), [_record(e) for e in found], unit


def _in_pieces(batch: pa.RecordBatch, body_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces of at most ``TEXT_AT_ONCE`` bytes of text, or a single row."""
    start, size = 0, 0
    for row, length in enumerate(pc.binary_length(batch.column(body_col)).to_pylist()):
        if row > start and size + (length or 0) > TEXT_AT_ONCE:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    yield batch.slice(start)


def _locate_batches(batches: Iterator[pa.RecordBatch], keep: list[str],
                    body_col: str) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in _in_pieces(whole, body_col)):
        counts, records, units = [], [], []
        for body in batch.column(batch.schema.get_field_index(body_col)).to_pylist():
            n, recs, unit = locate_body(body)
            counts.append(n)
            records.append(recs)
            units.append(unit)
        columns = [batch.column(batch.schema.get_field_index(c)) for c in keep]
        columns += [pa.array(counts, pa.int32()),
                    pa.array(records, pa.list_(_ARROW_RECORD)),
                    pa.array(units, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_records", "records",
                                                         "reply_unit"])


def locate_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace the reply text column ``body_col`` by the located records: ``n_records``, ``records``, ``reply_unit``.

    ``records`` is an array of ``struct<k array<string>, v array<string>>``: each record's
    keys in document order and their values as text (NULL arrays for a non-object record).
    ``n_records`` is NULL when no list is found or the body is not JSON.
    """
    keep = [c for c in replies.columns if c != body_col]
    schema = T.StructType([*[f for f in replies.schema.fields if f.name in keep],
                           *LOCATED_FIELDS])
    return replies.select(*keep, body_col).mapInArrow(
        lambda it: _locate_batches(it, keep, body_col), schema)


def locate_at_path(replies: DataFrame, records_path: str, unit_path: str | None = None,
                   body_col: str = "body") -> DataFrame:
    """Like :func:`locate_replies` for replies of one known layout, entirely JVM-side.

    ``records_path`` is the JSONPath of the record list (for example
    ``$.result.series[0].observations``) and ``unit_path`` that of the unit text. An empty
    or missing list gives NULL ``n_records``, as in the search. Numbers are returned as
    the JSON parser renders them rather than exactly as written.
    """
    elements = F.from_json(F.get_json_object(F.col(body_col), records_path), "array<string>")
    records = F.transform(elements, lambda e: F.struct(
        F.map_keys(F.from_json(e, "map<string,string>")).alias("k"),
        F.map_values(F.from_json(e, "map<string,string>")).alias("v")))
    found = F.when(F.size(elements) > 0, records)
    unit = F.get_json_object(F.col(body_col), unit_path) if unit_path else F.lit(None)
    keep = [c for c in replies.columns if c != body_col]
    return replies.select(
        *keep,
        F.when(F.size(elements) > 0, F.size(elements)).cast("int").alias("n_records"),
        found.cast(T.ArrayType(RECORD_TYPE)).alias("records"),
        unit.cast("string").alias("reply_unit"))
