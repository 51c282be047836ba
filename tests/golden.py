"""Hand-made readings and the results derived by hand from the rules.

1704067200 is 2024-01-01 00:00:00 UTC.  Rows are listed in input order.
"""

NAN = float("nan")

BATTERY = [
    ("u1", 1704105000.0, 1.00, "FULL"),
    ("u1", 1704103200.0, 0.50, "CHARGING"),
    ("u1", 1704103800.0, 0.60, "CHARGING"),
    ("u1", 1704103800.0, 0.60, "CHARGING"),        # exact copy: dropped
    ("u1", 1704110400.0, 0.90, "DISCHARGING"),
    ("u2", 1704153000.0, 0.20, "CHARGING"),        # 23:50, closed at 00:20 next day
    ("u2", 1704154800.0, 0.45, "DISCHARGING"),
    ("u3", 1704096000.0, 0.70, "CHARGING"),        # last reading: gap unknown, sums to 0
    ("u4", 1704099600.0, 0.30, "DISCHARGING"),
    ("u4", 1704099600.0, 0.30, "CHARGING"),        # copy with another status: first wins
    ("u4", 1704100200.0, 0.29, "DISCHARGING"),
    ("u5", 1704099600.0, 0.31, "DISCHARGING"),
    ("u5", 1704099600.0, 0.30, "CHARGING"),        # same instant, later row owns the gap
    ("u5", 1704099900.0, 0.35, "DISCHARGING"),
    ("u6", 1704099600.0, 0.10, "CHARGING"),
    ("u6", 1704099691.5, 0.11, None),              # null status still ends the interval
    ("u6", 1704100200.0, 0.20, "DISCHARGING"),
    ("u6", None, 0.25, "CHARGING"),                # no time: dropped
    ("u6", NAN, 0.26, "CHARGING"),                 # NaN time: dropped
    ("u7", 1704067200.0, 0.05, "CHARGING"),        # no cap: 2,880 minutes on one date
    ("u7", 1704240000.0, 0.80, "DISCHARGING"),
    ("u8", 1704099600.0, 0.40, "charging"),        # case matters
    ("u8", 1704100200.0, 0.50, "DISCHARGING"),
    ("u9", 1704099600.0, 0.40, "CHARGING "),       # trailing blank matters
    ("u9", 1704100200.0, 0.50, "DISCHARGING"),
    ("u10", 1704099600.0, NAN, "CHARGING"),        # NaN level equals null level
    ("u10", 1704099600.0, None, "DISCHARGING"),    # copy of the row above: dropped
    ("u10", 1704099660.0, 0.5, "FULL"),
    (None, 1704099600.0, 0.40, "CHARGING"),        # no user: dropped
    (None, 1704100200.0, 0.50, "CHARGING"),
]

CHARGING_PER_DAY = {
    ("u1", "2024-01-01"): 1_800_000_000,
    ("u2", "2024-01-01"): 1_800_000_000,
    ("u3", "2024-01-01"): 0,
    ("u5", "2024-01-01"): 300_000_000,
    ("u6", "2024-01-01"): 91_500_000,
    ("u7", "2024-01-01"): 172_800_000_000,
    ("u10", "2024-01-01"): 60_000_000,
}

STEPS = [
    ("u1", 1704106800.0, 20),
    ("u1", 1704103200.0, 10),
    ("u1", 1704103200.0, 10),                      # copy: counted once
    ("u1", 1704103200.0, 5),                       # other count, same instant: both count
    ("u1", 1704106799.999, 7),                     # 10:59:59.999 is hour 10
    ("u1", 1704153599.999, 3),
    ("u1", 1704153600.0, 4),                       # midnight starts the next day
    ("u2", 1704103200.0, 10),
    ("u2", 1704103800.0, 10),
    ("u3", 1704103200.0, None),                    # all-null bucket sums to 0
    ("u3", None, 99),                              # no time: dropped
    (None, 1704103200.0, 50),                      # no user: dropped
    ("u5", 1704103200.0, -3),                      # counter glitches are kept as sent
    ("u5", 1704103201.0, 65535),
]

LEGACY = [
    ("u2", 1704103200.0, "10.0"),                  # same reading as the current layout
    ("u2", 1704110400.0, "7"),
    ("u4", 1704103200.0, "NaN"),                   # unparsable counts are null
    ("u4", 1704103260.0, ""),
    ("u4", 1704103320.0, "1.5"),
    ("u4", None, "8"),                             # no time: dropped
    ("u6", 0.5, "2"),                              # a 1970 reading gives a 1970 date
]

STEPS_PER_DAY = {
    ("u1", "2024-01-01"): 45,
    ("u1", "2024-01-02"): 4,
    ("u2", "2024-01-01"): 27,
    ("u3", "2024-01-01"): 0,
    ("u4", "2024-01-01"): 0,
    ("u5", "2024-01-01"): 65532,
    ("u6", "1970-01-01"): 2,
}

STEPS_PER_HOUR = {
    ("u1", "2024-01-01", 10): 22,
    ("u1", "2024-01-01", 11): 20,
    ("u1", "2024-01-01", 23): 3,
    ("u1", "2024-01-02", 0): 4,
    ("u2", "2024-01-01", 10): 20,
    ("u2", "2024-01-01", 12): 7,
    ("u3", "2024-01-01", 10): 0,
    ("u4", "2024-01-01", 10): 0,
    ("u5", "2024-01-01", 10): 65532,
    ("u6", "1970-01-01", 0): 2,
}
