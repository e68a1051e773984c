"""Expressions that parse JSON payload columns. Malformed JSON yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.json_text import parse_object


def extract_product_ids(text: Column | str = "product_ids") -> Column:
    """Extract product ids, including duplicates; null if the text is not a valid product list."""
    return _extract_ids(text, "ProductIDs")


def extract_service_ids(text: Column | str = "service_ids") -> Column:
    """Extract service ids, including duplicates; null if the text is not a valid service list."""
    return _extract_ids(text, "ServiceIDs")


def _extract_ids(text: Column | str, array_name: str) -> Column:
    entries = parse_object(text, f"struct<{array_name} array<struct<ID string>>>")[
        array_name
    ]
    return F.array_compact(entries["ID"])


def extract_operation_flags(text: Column | str = "contract_operations") -> Column:
    """Extract a contract's flags as a map of operation to string value; null if the object is missing or invalid."""
    return parse_object(text, "struct<ContractOperations map<string, string>>")[
        "ContractOperations"
    ]
