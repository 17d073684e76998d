"""Column names and class labels shared by all jobs. Italian names match those used in the reports."""

MEASURES = ("stock", "real", "outgoing")
SHEET_COLUMNS = ("code", "description", "uom", *MEASURES)
INVENTORY_COLUMNS = (*SHEET_COLUMNS, "mese_rif")

# The cleaned dataset is deduplicated on KEY_COLUMNS; LOAD_ORDER determines which row is kept.
KEY_COLUMNS = ("code", "description", "mese_rif")
LOAD_ORDER = ("src_idx", "row_idx")

UNDERSTOCK = "SOTTO-SCORTA"
OPTIMAL_STOCK = "SCORTA OTTIMALE"
OVERSTOCK = "OVERSTOCK"
ABSENT = "ASSENTE"

HIGH_ROTATION = "ALTA"
MEDIUM_ROTATION = "MEDIA"
LOW_ROTATION = "BASSA"
NO_ROTATION = "NULLA"
ROTATION_CLASSES = (HIGH_ROTATION, MEDIUM_ROTATION, LOW_ROTATION, NO_ROTATION)

# Label for subtotal and grand total rows.
ALL = "ALL"
