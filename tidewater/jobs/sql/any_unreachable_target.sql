SELECT coalesce(bool_or(NOT kept), false) AS found FROM {{quarantine_rows}} q
