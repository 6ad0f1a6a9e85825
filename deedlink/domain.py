"""Property-specific constants: column layouts, code tables and scope defaults.

Operators elsewhere in the package are generic; this module is the one place
that knows the sales file layout and the certificate fields the linking uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 positional fields of a sales record, in file order.
SALE_COLUMNS = [
    "TRANSACTION_UNIQUE_IDENTIFIER",
    "PRICE",
    "DATE_OF_TRANSFER",
    "POSTCODE",
    "PROPERTY_TYPE",
    "OLD_NEW",
    "DURATION",
    "PAON",
    "SAON",
    "STREET",
    "LOCALITY",
    "TOWN_CITY",
    "DISTRICT",
    "COUNTY",
    "PPD_CATEGORY_TYPE",
    "RECORD_STATUS_MONTHLY_FILE_ONLY",
]

SALE_ID = "TRANSACTION_UNIQUE_IDENTIFIER"
SALE_STATUS = "RECORD_STATUS_MONTHLY_FILE_ONLY"

# Every sale field is text when read and staged.
SALE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALE_COLUMNS])

# Address parts that make the sale key, in key order.
SALE_KEY_PARTS = ["SAON", "PAON", "STREET", "POSTCODE"]
# Address parts that make the certificate key, in key order.
CERTIFICATE_KEY_PARTS = ["ADDRESS", "POSTCODE"]

# Columns a certificate archive must provide for staging.
REQUIRED_CERTIFICATE_COLUMNS = ["LOCAL_AUTHORITY", "ADDRESS", "POSTCODE", "TOTAL_FLOOR_AREA"]
# Columns kept when certificates are staged (plus the source dataset).
STAGED_CERTIFICATE_COLUMNS = ["ADDRESS", "POSTCODE", "TOTAL_FLOOR_AREA"]

# Code tables of the published sales fields. Codes not listed pass through
# unchanged, and matching is case-sensitive.
PROPERTY_TYPE_CODES = {
    "D": "Detached",
    "S": "Semi-Detached",
    "T": "Terraced",
    "F": "Flats/Maisonettes",
    "O": "Other",
}
OLD_NEW_CODES = {"Y": "newly built", "N": "old"}
DURATION_CODES = {"F": "Freehold", "L": "Leasehold"}

# Default scope of the sales load: one county, transfers from this date on.
DEFAULT_COUNTY = "GREATER LONDON"
DEFAULT_FROM_DATE = "2010-01-01"
# Region of authority_codes whose codes form the certificate allow-list.
DEFAULT_REGION = "London"

# Certificate families in the order their headers are listed.
CERTIFICATE_FAMILIES = ["domestic", "non-domestic", "display"]

# Output layout of the enriched sales table.
ENRICHED_COLUMNS = SALE_COLUMNS + ["TOTAL_FLOOR_AREA", "PARTIAL_POSTCODE"]
ROW_ID = "__index__"
