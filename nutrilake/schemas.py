"""Column lists and schemas shared by every stage of the catalogue."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 raw fields of a product document, in table order.
RAW_FIELDS = [
    "id",
    "_keywords",
    "allergens_from_ingredients",
    "brands",
    "categories",
    "categories_hierarchy",
    "countries",
    "countries_imported",
    "ecoscore_grade",
    "ecoscore_score",
    "generic_name_fr",
    "ingredients",
    "ingredients_hierarchy",
    "nutriments",
    "nutriscore_grade",
    "nutriscore_version",
    "nutrition_grade_fr",
    "origins",
    "packaging_hierarchy",
    "product_name",
    "product_name_fr",
    "product_type",
    "additives_tags",
]

# Raw fields that hold a list of strings.
ARRAY_FIELDS = [
    "_keywords",
    "categories_hierarchy",
    "ingredients_hierarchy",
    "packaging_hierarchy",
    "additives_tags",
]

# Raw fields that hold nested JSON and are stored as text.
NESTED_FIELDS = ["ingredients", "nutriments"]

NUMERIC_FIELDS = ["ecoscore_score"]

# Raw fields stored as plain strings (the id included).
PLAIN_FIELDS = [
    f for f in RAW_FIELDS if f not in ARRAY_FIELDS + NESTED_FIELDS + NUMERIC_FIELDS
]

# The eight per-100 g nutrients: processed column name -> key in the nutrient object.
NUTRIENT_KEYS = {
    "energy_100g": "energy_100g",
    "fat_100g": "fat_100g",
    "saturated_fat_100g": "saturated-fat_100g",
    "carbohydrates_100g": "carbohydrates_100g",
    "sugars_100g": "sugars_100g",
    "fiber_100g": "fiber_100g",
    "proteins_100g": "proteins_100g",
    "salt_100g": "salt_100g",
}
NUTRIENTS = list(NUTRIENT_KEYS)

# The nine clustering features.
FEATURES = NUTRIENTS + ["additives_count"]

# Nutrition grades from best to worst.
GRADES = ["a", "b", "c", "d", "e"]

# Keywords that mark a product as organic.
ORGANIC_WORDS = ["bio", "organic"]

# Category values that mean "no category" once edge spaces are removed.
PLACEHOLDER_CATEGORIES = ["null", "undefined", "unknown", ""]

# Characters a clean product name may keep besides ASCII letters, digits,
# space, comma, full stop and hyphen.
NAME_EXTRA_LETTERS = (
    "àáâäãåąčćęèéêëėįìíîïłńòóôöõøùúûüųūÿýżźñçšž"
    "ÀÁÂÄÃÅĄĆČĖĘÈÉÊËÌÍÎÏĮŁŃÒÓÔÖÕØÙÚÛÜŲŪŸÝŻŹÑßÇŒÆŠŽ"
)

_S = T.StringType()
_A = T.ArrayType(T.StringType())


def _raw_type(name: str) -> T.DataType:
    if name in ARRAY_FIELDS:
        return _A
    if name in NUMERIC_FIELDS:
        return T.DoubleType()
    return _S


RAW_SCHEMA = T.StructType([T.StructField(f, _raw_type(f), True) for f in RAW_FIELDS])

DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("nutriscore", _S, True),
        T.StructField("product_name_clean", _S, True),
        T.StructField("additives_list", _A, True),
        T.StructField("health_score", T.DoubleType(), True),
        T.StructField("is_ultra_processed", T.BooleanType(), True),
    ]
    + [T.StructField(n, T.DoubleType(), True) for n in NUTRIENTS]
    + [T.StructField("is_bio", T.BooleanType(), True)]
)

PROCESSED_FIELDS = RAW_FIELDS + [f.name for f in DERIVED_SCHEMA.fields]

FEATURE_COLUMNS = (
    ["id", "product_name"]
    + NUTRIENTS
    + [
        "health_score",
        "additives_count",
        "nutriscore",
        "nutriscore_numeric",
        "is_bio",
        "is_ultra_processed",
    ]
)

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType(), True),
        T.StructField("code", _S, True),
        T.StructField("action", _S, True),
        T.StructField("editor", _S, True),
        T.StructField("source", _S, True),
        T.StructField("edited_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("payload", _S, True),
    ]
)

DUMP_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True), T.StructField("line", _S, True)]
)
