"""Domain constants shared by all jobs: keys, signals, seasons and brands."""

# Seven columns identify a series: one product in one region.
PRODUCT_COLS = (
    "collection_code",
    "brand_line",
    "material_no",
    "style_code",
    "grid_value",
    "style_text",
)
SERIES_KEY_COLS = (*PRODUCT_COLS, "region_code")
MONTH_COL = "month_start"
PANEL_KEY_COLS = (*SERIES_KEY_COLS, MONTH_COL)
TIME_ORDER_COLS = (MONTH_COL, *SERIES_KEY_COLS)

# A spreadsheet row is keyed by workbook, sheet and row number.
SHEET_KEY_COLS = ("workbook_id", "sheet_name")
SHEET_ROW_KEY_COLS = (*SHEET_KEY_COLS, "row_no")

# Forecast horizon: an order covers demand for this many months after the month it is placed.
HORIZON_MONTHS = 4
TARGET = "demand_4m"

# Search-interest signals: two product categories and six search terms.
CATEGORY_SIGNALS = ("glasses", "sunglasses")
TERM_SIGNALS = (
    "trend_acetate_eyewear",
    "trend_metal_eyewear",
    "trend_benefit_eyewear",
    "trend_velquor_frames",
    "trend_lumbrezza_frames",
    "trend_ondrix_bay_frames",
)
SIGNALS = (*CATEGORY_SIGNALS, *TERM_SIGNALS)
SIGNAL_LAGS = (3, 6)

# Maps each season flag to the calendar months in which it is set.
SEASONS = {
    "is_summer": (6, 7, 8),
    "is_holiday_season": (11, 12),
    "is_insurance_reset": (1,),
}

# Maps brand line keywords to brand names. If a line matches several brands, the first one
# listed here takes precedence.
BRANDS = {"ONDRIX BAY": "Ondrix Bay", "LUMBREZZA": "Lumbrezza", "VELQUOR": "Velquor"}
BRAND_TIERS = {"Ondrix Bay": "Premium", "Lumbrezza": "Premium", "Velquor": "Sport"}

STYLE_ATTRIBUTES = ("material", "shape", "frame_type")
