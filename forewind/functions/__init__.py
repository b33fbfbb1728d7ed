"""Column-level building blocks shared by the operators."""

from forewind.functions.dates import (calendar_key, date_lit, first_of_month, is_leap_year,
                                      is_reported, jan1_weekday, month_diff, pad_key,
                                      parse_date_text, sales_days_between)

__all__ = ["calendar_key", "date_lit", "first_of_month", "is_leap_year", "is_reported",
           "jan1_weekday", "month_diff", "pad_key", "parse_date_text", "sales_days_between"]
