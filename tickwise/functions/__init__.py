"""Column expressions shared by the operators."""

from tickwise.functions.symbols import clean_ticker, vendor_symbol
from tickwise.functions.values import nan_to_null, is_present, ratio_minus_one

__all__ = ["clean_ticker", "vendor_symbol", "nan_to_null", "is_present", "ratio_minus_one"]
