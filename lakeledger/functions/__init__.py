"""Column expressions: native Catalyst functions only, no Python UDFs."""

from lakeledger.functions.identity import age_from_birth_year, id_birth_year, pseudonymize
from lakeledger.functions.money import (net_paid, null_safe_total, outstanding, outstanding_principal,
                                        presence_flag)
from lakeledger.functions.phone import digits_only, mask_phone_digits, normalize_phone
from lakeledger.functions.timeparts import (daily_run_window, date_partition_values, floor_to_hour,
                                            local_month, millis_window_predicate, offset_date, utc,
                                            with_date_partitions)

__all__ = [
    "age_from_birth_year", "id_birth_year", "pseudonymize", "net_paid", "null_safe_total", "outstanding",
    "outstanding_principal", "presence_flag", "digits_only", "mask_phone_digits", "normalize_phone",
    "daily_run_window", "date_partition_values", "floor_to_hour", "local_month", "millis_window_predicate",
    "offset_date", "utc", "with_date_partitions",
]
