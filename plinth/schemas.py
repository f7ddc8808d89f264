"""Fixed texts and column lists of the listing data: file headers, field names and constants."""

from __future__ import annotations

# Header line of a raw listing CSV file, as the listings site exports it.
RAW_HEADER = (
    "POSTED_BY,UNDER_CONSTRUCTION,RERA,BHK_NO.,BHK_OR_RK,SQUARE_FT,READY_TO_MOVE,RESALE,"
    "ADDRESS,LONGITUDE,LATITUDE,TARGET(PRICE_IN_LACS)"
)

# Header line of a cleaned listing CSV file (area in square metres, price in pounds).
CLEANED_HEADER = (
    "POSTED_BY,UNDER_CONSTRUCTION,RERA,BHK_NO.,SQUARE_M,READY_TO_MOVE,RESALE,"
    "ADDRESS,LONGITUDE,LATITUDE,TARGET(PRICE_IN_BGP)"
)

# Snake-case names of the twelve raw fields, in file order.
RAW_FIELDS = [
    "posted_by", "under_construction", "rera", "bhk_no", "bhk_or_rk", "square_ft",
    "ready_to_move", "resale", "address", "longitude", "latitude", "price_lacs",
]

# Snake-case names of the eleven cleaned fields, in file order.
CLEANED_FIELDS = [
    "posted_by", "under_construction", "rera", "bhk_no", "square_m",
    "ready_to_move", "resale", "address", "longitude", "latitude", "price_gbp",
]

FLAG_FIELDS = ["under_construction", "rera", "ready_to_move", "resale"]

# The eight features of the per-seller price models, in model order.
MODEL_FEATURES = [
    "under_construction", "rera", "bhk_no", "square_m",
    "ready_to_move", "resale", "longitude", "latitude",
]
LABEL = "price_gbp"

# Unit conversions. The cleaning jobs divide square feet by 10.7639104 and compute
# (lacs / 94.94) * 100000; the analysis script divides by 10.764 and computes
# (lacs * 100000) / 94.94. Both forms are kept because they differ in the last bits.
SQFT_PER_SQM_CLEANING = 10.7639104
SQFT_PER_SQM_ANALYSIS = 10.764
INR_PER_GBP = 94.94
INR_PER_LAC = 100000.0

# Seller codes of the notebook's pooled model table: Dealer 0, Builder 1, Owner 2, others 0.
NOTEBOOK_MODEL_SELLER_CODES = {"Dealer": 0, "Builder": 1, "Owner": 2}
NOTEBOOK_MODEL_SELLER_DEFAULT = 0

# Seller codes of the notebook's scatter plot: Owner 0, Dealer 1, Builder 2, others skipped.
NOTEBOOK_PLOT_SELLER_CODES = {"Owner": 0, "Dealer": 1, "Builder": 2}

SELLERS = ["Builder", "Dealer", "Owner"]
