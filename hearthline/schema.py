"""Dataset definitions and schemas for delivered sales and listing records."""

from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Dataset:
    """Dataset-specific settings for sales or listings, which share the same schema."""

    name: str
    file_prefix: str
    event_date: str
    price: str


SOLD = Dataset("sold", "Sold", event_date="close_date", price="close_price")
LISTINGS = Dataset(
    "listings", "Listing", event_date="listing_contract_date", price="list_price"
)
DATASETS = (SOLD, LISTINGS)


class Field(NamedTuple):
    """Maps an extract's CSV header to a column name and the logical type used to parse it."""

    header: str
    column: str
    kind: str


FIELDS = (
    Field("ListingKey", "listing_key", "key"),
    Field("PropertyType", "property_type", "text"),
    Field("PropertySubType", "property_sub_type", "text"),
    Field("ListingStatus", "listing_status", "text"),
    Field("ClosePrice", "close_price", "number"),
    Field("ListPrice", "list_price", "number"),
    Field("OriginalListPrice", "original_list_price", "number"),
    Field("LivingArea", "living_area", "number"),
    Field("LotSizeAcres", "lot_size_acres", "number"),
    Field("YearBuilt", "year_built", "number"),
    Field("DaysOnMarket", "days_on_market", "number"),
    Field("BedroomsTotal", "bedrooms_total", "number"),
    Field("BathroomsTotalInteger", "bathrooms_total_integer", "number"),
    Field("ListingContractDate", "listing_contract_date", "date"),
    Field("PurchaseContractDate", "purchase_contract_date", "date"),
    Field("CloseDate", "close_date", "date"),
    Field("ContractStatusChangeDate", "contract_status_change_date", "date"),
    Field("Latitude", "latitude", "number"),
    Field("Longitude", "longitude", "number"),
    Field("CountyOrParish", "county_or_parish", "text"),
    Field("City", "city", "text"),
    Field("PostalCode", "postal_code", "text"),
    Field("MLSAreaMajor", "mls_area_major", "text"),
    Field("ListOfficeName", "list_office_name", "text"),
    Field("BuyerOfficeName", "buyer_office_name", "text"),
    Field("ListAgentFullName", "list_agent_full_name", "text"),
    Field("ListAgentEmail", "list_agent_email", "text"),
    Field("PublicRemarks", "public_remarks", "text"),
    Field("BuilderName", "builder_name", "text"),
    Field("WaterfrontYN", "waterfront_yn", "text"),
    Field("TaxYear", "tax_year", "number"),
)
NUMBER_COLUMNS = tuple(field.column for field in FIELDS if field.kind == "number")
DATE_COLUMNS = tuple(field.column for field in FIELDS if field.kind == "date")

# Metadata columns that identify the source of a record.
LINEAGE_COLUMNS = ("row_id", "source_file", "record_no")

_LOADED_TYPES = {
    "key": "bigint",
    "text": "string",
    "number": "double",
    "date": "string",
}

# Schema of loaded sales and listings: numbers are typed, dates remain unparsed strings.
RECORD_SCHEMA = "row_id bigint, source_file string, " + ", ".join(
    f"{field.column} {_LOADED_TYPES[field.kind]}" for field in FIELDS
)

# Schema of raw records as read from source files: every known field is a string.
RAW_SCHEMA = "source_file string, record_no bigint, " + ", ".join(
    f"{field.column} string" for field in FIELDS
)
