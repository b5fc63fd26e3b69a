"""Keyword rules for drugs, radiology notes and urine outputs.

Keywords match as substrings of the lower-cased text, including inside words, and negation is ignored. For rule sets
that assign a single tag, the first match in declaration order takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.text import KeywordRules, keyword_flag, keyword_tag

# Drug names or name stems by drug class.
MEDICATION_CLASSES: KeywordRules = {
    "antibiotic": (
        "cef",
        "cillin",
        "cycline",
        "mycin",
        "penem",
        "floxacin",
        "aztreonam",
        "metronidazole",
        "vancomycin",
    ),
    "vasopressor_inotrope": (
        "norepinephrine",
        "epinephrine",
        "phenylephrine",
        "vasopressin",
        "dobutamine",
        "dopamine",
        "milrinone",
    ),
    "sedative_analgesic": (
        "propofol",
        "fentanyl",
        "midazolam",
        "dexmedetomidine",
        "hydromorphone",
        "morphine",
        "lorazepam",
    ),
    "anticoagulant": ("heparin", "warfarin", "enoxaparin", "apixaban", "rivaroxaban"),
    "insulin": ("insulin",),
    "diuretic": (
        "furosemide",
        "bumetanide",
        "torsemide",
        "chlorothiazide",
        "metolazone",
    ),
    "steroid": ("prednisone", "methylprednisolone", "hydrocortisone", "dexamethasone"),
    "bronchodilator": ("albuterol", "ipratropium", "tiotropium", "levalbuterol"),
}

# Keywords by imaging modality. Spaces and newlines in a keyword are significant.
MODALITIES: KeywordRules = {
    "ct": ("ct ", "ct\n", "computed tomography"),
    "xray": ("xray", "x-ray", "portable chest", "chest (pa", "radiograph"),
    "ultrasound": ("ultrasound", " us ", "doppler"),
    "mri": ("mri", "magnetic resonance"),
}

# Keywords by body region.
BODY_REGIONS: KeywordRules = {
    "chest": ("chest", "lung", "pulmonary"),
    "abdomen_pelvis": ("abdomen", "abdominal", "liver", "gallbladder", "pelvis"),
    "head": ("head", "brain", "stroke"),
    "spine": ("spine", "cervical", "thoracic", "lumbar"),
    "extremity": ("extremity", "knee", "ankle", "foot", "hand", "wrist", "shoulder"),
}

# Keywords by radiology note flag. Each flag is set independently.
NOTE_FLAGS: KeywordRules = {
    "has_impression": ("impression:",),
    "mentions_cxr": ("chest",),
    "mentions_line_or_tube": ("line", "tube", "catheter"),
    "mentions_effusion": ("effusion",),
    "mentions_pneumonia_or_opacity": ("pneumonia", "opacity", "consolidation"),
}

# Keywords that identify a urine output, keyed by the item dictionary column to search.
URINE_KEYWORDS: KeywordRules = {
    "item_label": ("urine", "foley", "void"),
    "item_category": ("urine",),
}

_LOWERCASE_COLUMN = "_lowered"


def tag_medications(orders: DataFrame) -> DataFrame:
    """Add a ``medication_category`` column derived from ``drug``."""
    return _apply_keyword_rules(
        orders,
        "drug",
        {"medication_category": keyword_tag(_LOWERCASE_COLUMN, MEDICATION_CLASSES)},
    )


def tag_notes(notes: DataFrame) -> DataFrame:
    """Add ``modality``, ``body_region`` and the ``NOTE_FLAGS`` columns, derived from each note's full ``text``."""
    tags = {
        "modality": keyword_tag(_LOWERCASE_COLUMN, MODALITIES),
        "body_region": keyword_tag(_LOWERCASE_COLUMN, BODY_REGIONS),
    }
    flags = {
        name: keyword_flag(_LOWERCASE_COLUMN, keywords)
        for name, keywords in NOTE_FLAGS.items()
    }
    return _apply_keyword_rules(notes, "text", tags | flags)


def is_urine() -> Column:
    """Return a boolean column that is true where a labelled output event is urine."""
    conditions = (
        f"contains(lower({column}), '{keyword}')"
        for column, keywords in URINE_KEYWORDS.items()
        for keyword in keywords
    )
    return F.expr(" OR ".join(conditions))


def _apply_keyword_rules(
    df: DataFrame, text_column: str, derived_columns: dict[str, Column]
) -> DataFrame:
    """Add ``derived_columns``, lower-casing the text in a separate projection: once per row, not once per keyword."""
    return (
        df.withColumn(_LOWERCASE_COLUMN, F.lower(text_column))
        .withColumns(derived_columns)
        .drop(_LOWERCASE_COLUMN)
    )
