"""Label lists and lookup tables used by the cleaning and mart rules.

They are plain data so that a caller can pass other lists to the operators.
"""

from __future__ import annotations

# Category groups, keyed on the upper-cased, untrimmed raw category.
CATEGORY_GROUPS: dict[str, tuple[str, ...]] = {
    "Tech & Office": ("ELECTRONICS", "OFFICE SUPPLIES"),
    "Fashion & Accessories": ("CLOTHING", "ACCESSORIES"),
    "Home & Living": ("HOME & GARDEN", "FURNITURE"),
    "Sports & Outdoors": ("SPORTS", "OUTDOOR"),
    "Books & Media": ("BOOKS", "MEDIA"),
}
CATEGORY_GROUP_OTHER = "Other"

# US regions by two-letter state code.
REGIONS: dict[str, tuple[str, ...]] = {
    "West": ("AK", "AZ", "CA", "CO", "HI", "ID", "MT", "NM", "NV", "OR", "UT", "WA", "WY"),
    "South": ("AL", "AR", "FL", "GA", "KY", "LA", "MS", "NC", "OK", "SC", "TN", "TX", "VA", "WV"),
    "Central": ("IA", "IL", "IN", "KS", "MI", "MN", "MO", "ND", "NE", "OH", "SD", "WI"),
    "East": ("CT", "DC", "DE", "MA", "MD", "ME", "NH", "NJ", "NY", "PA", "RI", "VT"),
}
REGION_OTHER = "Other"

# Payment method spellings, keyed on the lower-cased, untrimmed raw value.
PAYMENT_METHOD_ALIASES: dict[str, tuple[str, ...]] = {
    "credit_card": ("cc", "creditcard"),
    "debit_card": ("dc", "debitcard"),
    "apple_pay": ("applepay",),
    "google_pay": ("googlepay",),
}

# Lower-cased payment statuses that count as a successful payment.
SUCCESS_STATUSES: tuple[str, ...] = ("completed", "success", "approved")

# Device categories by lower-cased device type.
DEVICE_CATEGORIES: dict[str, tuple[str, ...]] = {
    "Mobile": ("mobile", "tablet", "smartphone"),
    "Desktop": ("desktop", "laptop", "pc"),
}
DEVICE_OTHER = "Other"

# Lower-cased event types that count as a conversion.
CONVERSION_TYPES: tuple[str, ...] = ("purchase", "checkout", "conversion", "order_completed")

# Funnel stages, in funnel order, with the lower-cased event type of each.
FUNNEL_STAGES: tuple[tuple[str, str], ...] = (
    ("page_views", "page_view"),
    ("product_views", "product_view"),
    ("add_to_cart", "add_to_cart"),
    ("checkout_started", "checkout"),
    ("purchases", "purchase"),
)

# Accepted labels of the derived columns.
PRICE_TIERS = ("Budget", "Mid", "Premium", "Unknown")
STORE_AGE_CATEGORIES = ("New", "Established", "Mature", "Unknown")
STOCK_STATUSES = ("Critical", "Low", "Overstock", "Normal")
SEVERITIES = ("High", "Medium", "Low")

# Inventory alert rules: type, severity and fixed message. The conditions
# live in the alert operator.
ALERT_MESSAGES: dict[str, tuple[str, str]] = {
    "Critical Stock": ("High", "Immediate restocking required - out of stock or critically low"),
    "Low Stock": ("Medium", "Reorder recommended - quantity below reorder point"),
    "Overstock": ("Low", "Excessive inventory - consider promotions or redistribution"),
    "Stale Inventory": ("Medium", "No restock in 60+ days - verify product demand"),
    "High-Value Item Alert": ("High", "High-value product needs reorder - priority restocking"),
}
