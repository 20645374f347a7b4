"""One frozen object for every threshold, label and market value.

The detection thresholds are market specific and must be recalibrated per
market (see ``threshold_calibration``), so nothing in the jobs hard-codes them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Config:
    # Markets the jobs study; other markets are out of scope.
    markets: tuple[str, ...] = ("MARKET_CODE_1", "MARKET_CODE_2", "MARKET_CODE_3")
    # The third-party logistics partner paid a fixed commission per parcel.
    partner: str = "3PL_PARTNER"
    # The delivery sub-region where the abuse concentrates.
    high_risk_region: str = "HIGH_RISK_REGION"
    # Internal seller categories excluded from the base dataset.
    excluded_categories: tuple[str, ...] = (
        "Packaging Material",
        "Logistics Services",
        "Platform Services",
        "Seller Tools",
    )

    # Look-back windows in days, each ending the day before as_of.
    base_days: int = 91
    trend_days: int = 456
    retention_days: int = 180
    economics_days: int = 120
    # Months before the month of (as_of - baseline_gap_days) form the baseline.
    baseline_gap_days: int = 90
    anomaly_multiple: float = 2.0

    # Fixed commission paid per parcel, in USD.
    commission_usd: float = 0.25

    # Seller signals: each is tested on the already rounded metric.
    split_packages_per_order: float = 2.0  # fires when >
    no_consolidation_items_per_package: float = 1.2  # fires when <=
    low_weight_kg: float = 0.2  # fires when <
    small_dimension_min_cm: float = 10.0  # fires when within [min, max]
    small_dimension_max_cm: float = 30.0
    arbitrage_price_usd: float = 0.25  # fires when <
    partner_share_pct: float = 50.0  # fires when >
    packages_per_courier: float = 100.0  # fires when >
    intra_region_share_pct: float = 50.0  # fires when >
    investigate_score: int = 4
    high_confidence_score: int = 6
    # A rider carrying at least this share of a flagged seller-month's parcels is reported with it.
    rider_pair_share_pct: float = 50.0

    # Device retention labels, on the unrounded share in percent.
    retention_above_baseline_pct: float = 20.0
    retention_investigate_pct: float = 40.0

    # Upper edges (exclusive) of the USD item-price buckets 1..6; bucket 7 is the rest.
    price_bucket_edges: tuple[float, ...] = (0.10, 0.25, 0.50, 1.00, 2.00, 5.00)
    price_bucket_labels: tuple[str, ...] = (
        "Bucket 1: Below 0.10 USD",
        "Bucket 2: 0.10 to 0.25 USD",
        "Bucket 3: 0.25 to 0.50 USD",
        "Bucket 4: 0.50 to 1.00 USD",
        "Bucket 5: 1.00 to 2.00 USD",
        "Bucket 6: 2.00 to 5.00 USD",
        "Bucket 7: Above 5.00 USD",
    )

    # Arbitrage zones by commission / item value, highest first (zone_no 1..4).
    zone_labels: tuple[str, ...] = (
        "Extreme Arbitrage (>3x)",
        "High Arbitrage (2x to 3x)",
        "Arbitrage Zone (1x to 2x)",
        "No Arbitrage (<1x)",
    )
    zone_lower_bounds: tuple[float, ...] = (3.0, 2.0, 1.0)

    # Shipping-discount blocking rule.
    rule_threshold_usd: float = 1.0
    rule_min_cheap_items: int = 10
    rule_exempt_seller_types: tuple[str, ...] = ("Flagship", "Certified")
    rule_new_buyer_label: str = "New Buyer"
    rule_repeat_buyer_label: str = "Repeat Buyer"

    # Seller-buyer link job.
    link_days: int = 30
    link_lifetime_days: int = 7
    link_drop_pct: float = 50.0
    crowded_device_cap: int = 50
    # A buyer sharing devices with staff of at least this many flagged shops is reported.
    multi_shop_min_shops: int = 2

    # Watchlist after enforcement.
    watch_days: int = 90
    quiet_days: int = 30
    streak_weeks: int = 2
    monitor_weeks: int = 13
    new_seller_days: int = 90

    def with_(self, **changes) -> "Config":
        """A copy with some fields replaced."""
        return replace(self, **changes)


DEFAULT_CONFIG = Config()
