"""Domain values of the funnel data: flags, sentinels, aliases and defaults."""

from __future__ import annotations

# Yes / no flags as typed in the sheets.
YES = "是"
NO = "否"

# Purchase label values: bought / did not buy.
BOUGHT = "有買"
NOT_BOUGHT = "沒買"

# Session values that name a lead source instead of a seminar:
# a bought lead list, and the ticketing site.
LEAD_LIST = "名單型"
TICKETING = "活動通"
SENTINEL_SESSIONS = (LEAD_LIST, TICKETING)

# Channel names assigned from the sentinels; the ticketing one is also the
# default for a missing channel.
CHANNEL_LEAD_LIST = "名單型"
CHANNEL_TICKETING = "Accupass 活動通"

# Whole-value spelling aliases: channel (double space), venues, salary bands
# (half-width tilde) and the old name of the top course plan.
CHANNEL_ALIASES = {"Facebook  社團": "Facebook 社團"}
VENUE_ALIASES = {
    "晨星會舘": "晨星會館",
    "藍鯨商務旅館": "藍鯨商旅",
    "光點共享空間二樓": "光點共享空間",
    "青松文教中心 ": "青松文教中心",
}
SALARY_ALIASES = {
    "$30,000~50,000": "$30,000～50,000",
    "$50,000~100,000": "$50,000～100,000",
}
PLAN_ALIASES = {"白金升級VIP": "VIP鑽石尊爵"}

# The cancelled seminar: any session text containing this date is excluded.
CANCELLED_SESSION = "5/5"

# Session labels give month and day of this year's season.
SEASON = 2018

# Default values for missing customer attributes.
UNKNOWN = "Unknown"
MISSING_PHONE = "ya"

# Weekend weekdays in session labels: Saturday and Sunday.
WEEKEND = ("六", "日")

# Report dimensions, and the model features (the same without the date).
REPORT_DIMS = ("variation", "salary_band", "channel", "city", "session_date", "weekday", "venue")
MODEL_FEATURES = ("variation", "salary_band", "channel", "city", "venue", "weekday")

# Registration category columns inspected by the profiling reports.
CATEGORY_COLUMNS = ("variation", "session_raw", "salary_band", "occupation", "channel", "attended")
DOMAIN_COLUMNS = ("variation", "session_raw", "salary_band", "channel", "attended")
KEY_CANDIDATES = ("name", "email", "phone")

# Sheet provenance columns, ignored when comparing rows for exact repeats.
SHEET_COLUMNS = ("sheet_idx", "sheet_name")
