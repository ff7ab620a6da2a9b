"""Column names, table names and constants for the reporting domain."""

NAME = "aggregate_name"
BOX = "boxc"
SHEET = "table_c"
AMOUNT = "sum_numeric_position"
PERIOD = "period_end"

# Data type of all published amount totals.
MONEY = "decimal(38,2)"

# Dimensions that locate a box on a form: sheet, row, column and layer.
PLACE_DIMENSIONS = ("table_c", "row_map", "col", "z")

# Dimensions that hold a code, usually followed by a label in parentheses.
CODED_DIMENSIONS = ("met", "cud", "tya", "mcy", "bas", "cps", "rcp", "rpr", "mcb")

DIMENSIONS = (*PLACE_DIMENSIONS, *CODED_DIMENSIONS)
MAPPING_COLUMNS = (BOX, *DIMENSIONS)

# Dimensions that the report template filters on.
TEMPLATE_DIMENSIONS = (
    "table_c",
    "met",
    "mcy",
    "bas",
    "cud",
    "cps",
    "rcp",
    "rpr",
    "mcb",
)

# Position report column for each of those dimensions, in the order of the template's predicates.
REPORT_COLUMNS = {
    "met": "Metrics",
    "rcp": "RCP",
    "mcy": "main_category",
    "bas": "Base",
    "table_c": "tab_value",
    "cud": "CUD",
    "cps": "CPS",
    "rpr": "RPR",
    "mcb": "MCB",
}

# Markers that restrict an equation to specific bank groups. The first match applies.
BANK_SCOPES = {"BSOC": ("BSOC", "BKSX"), "HSBB": ("HSBB",)}
ALL_BANKS = "ALL"

# Table names referenced in scripts.
MAPPING_TABLE = "box_mapping"
POSITION_TABLE = "box_positions"
REPORT_TABLE = "position_report"
