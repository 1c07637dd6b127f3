"""Plain-Python versions of the ingest and enrichment rules, for comparison."""

from __future__ import annotations

import ast
import json
import math
import re

RAW_FIELDS = [
    "id", "_keywords", "allergens_from_ingredients", "brands", "categories",
    "categories_hierarchy", "countries", "countries_imported", "ecoscore_grade",
    "ecoscore_score", "generic_name_fr", "ingredients", "ingredients_hierarchy",
    "nutriments", "nutriscore_grade", "nutriscore_version", "nutrition_grade_fr",
    "origins", "packaging_hierarchy", "product_name", "product_name_fr",
    "product_type", "additives_tags",
]
ARRAYS = {"_keywords", "categories_hierarchy", "ingredients_hierarchy", "packaging_hierarchy", "additives_tags"}
NUTRIENT_KEYS = {
    "energy_100g": "energy_100g", "fat_100g": "fat_100g",
    "saturated_fat_100g": "saturated-fat_100g", "carbohydrates_100g": "carbohydrates_100g",
    "sugars_100g": "sugars_100g", "fiber_100g": "fiber_100g",
    "proteins_100g": "proteins_100g", "salt_100g": "salt_100g",
}


def _no_constants(name):
    raise ValueError(name)


def parse_strict(line):
    try:
        return True, json.loads(line, parse_constant=_no_constants)
    except (ValueError, TypeError):
        return False, None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _type_ok(name, v):
    if v is None:
        return True
    if name in ARRAYS:
        return isinstance(v, list) and all(isinstance(x, str) for x in v)
    if name == "ecoscore_score":
        return _is_number(v) or isinstance(v, str)
    if name == "ingredients":
        return isinstance(v, list) and all(isinstance(x, dict) for x in v)
    if name == "nutriments":
        return isinstance(v, dict)
    return isinstance(v, str)


def reject_reason(line, check_id=True):
    ok, doc = parse_strict(line)
    if not ok:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    if check_id and "id" in doc and doc["id"] is None:
        return "null_id"
    if not all(_type_ok(k, doc[k]) for k in RAW_FIELDS if k in doc):
        return "bad_type"
    return None


def _scrub(s):
    for ch in "\"'()":
        s = s.replace(ch, " ")
    return s


def _to_double(v):
    if _is_number(v):
        f = float(v)
    elif isinstance(v, str):
        t = v.strip(" ")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
            return None
        f = float(t)
    else:
        return None
    return f if math.isfinite(f) else None


def raw_row(doc):
    out = {}
    for k in RAW_FIELDS:
        if k not in doc:
            out[k] = [] if k in ARRAYS else (-1.0 if k == "ecoscore_score" else "")
            continue
        v = doc[k]
        if v is None:
            out[k] = None
        elif k in ARRAYS:
            out[k] = list(v)
        elif k == "ecoscore_score":
            out[k] = _to_double(v)
        elif k == "ingredients":
            out[k] = [
                {f: ("" if f not in e else e[f]) for f in ["id", "text", "vegan", "vegetarian"]}
                for e in v
            ]
        elif k == "nutriments":
            out[k] = v
        else:
            out[k] = _scrub(v)
    return out


def literal_object(text):
    """Parse JSON or Python literal text; None when it does not parse."""
    if text is None or text == "":
        return None
    try:
        return json.loads(text)
    except ValueError:
        pass
    try:
        return ast.literal_eval(text.replace("nan", "None"))
    except (ValueError, SyntaxError):
        return None


def nutrients(text):
    obj = literal_object(text)
    if not isinstance(obj, dict):
        return {c: None for c in NUTRIENT_KEYS}
    return {c: _to_double(obj.get(k)) if not isinstance(obj.get(k), bool) else None for c, k in NUTRIENT_KEYS.items()}
