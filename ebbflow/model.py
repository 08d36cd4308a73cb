"""Column layout of the customer change feed and its tables."""

# Business key and sequence column of the customer dataset.
KEY = "id"
SEQUENCE = "modified"

# The twelve text attributes of a customer record, in writer order.
TEXT_COLUMNS = [
    "title",
    "first_name",
    "last_name",
    "dob",
    "job",
    "contact_phone",
    "contact_email",
    "address_no",
    "address_city",
    "address_country",
    "address_postcode",
    "address_street",
]

ADDRESS_COLUMNS = [
    "address_no",
    "address_city",
    "address_country",
    "address_postcode",
    "address_street",
]

CONTACT_COLUMNS = ["contact_phone", "contact_email"]

# The fifteen columns of a record as written, in writer order.
PAYLOAD_COLUMNS = [KEY, *TEXT_COLUMNS, "created", SEQUENCE]

# Lineage columns added when rows are loaded into a table.
SOURCE = "_source"
LOAD_DATE = "_load_date"
LINEAGE_COLUMNS = [SOURCE, LOAD_DATE]

# Column of the feed table naming the landed file of a row, relative to the dataset root.
LAND_PATH = "land_path"

FEED_COLUMNS = [*PAYLOAD_COLUMNS, LAND_PATH]
STATE_COLUMNS = [*PAYLOAD_COLUMNS, *LINEAGE_COLUMNS]

# Timestamp layout used whenever times are written as text: six fraction digits.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
