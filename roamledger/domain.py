"""Domain constants for roaming deals: services, destinations, sides and units."""

from typing import NamedTuple

# Services that a deal can price.
SERVICES = ("voice_mo", "voice_mt", "sms", "data", "volte")

# Services priced by destination class.
CLASSED_SERVICES = ("voice_mo", "sms", "volte")

# Call destination classes, and the valid destination values for a deal entry.
DESTINATION_CLASSES = ("home", "local", "international")
DESTINATIONS = (*DESTINATION_CLASSES, "all")

# Deal sides from one party's perspective, and in the party-neutral form used for storage.
VIEWER_SIDES = ("inbound", "outbound")
STORAGE_SIDES = ("client_to_partner", "partner_to_client")
SIDES = (*VIEWER_SIDES, *STORAGE_SIDES)

# Maps each entry type to its list field within a deal side.
ENTRY_LISTS = {"iot": "iot_rates", "commitment": "commitments", "tap": "tap_rates"}

# Key columns identifying a network pair in usage lines and in the monthly table.
LINE_PAIR_COLUMNS = ("home_pmn_code", "visitor_pmn_code")
PAIR_COLUMNS = ("hpmn", "vpmn")

# Amounts or volumes that differ by less than this (half a cent) are considered equal.
TOLERANCE = 0.005


class Unit(NamedTuple):
    """A unit of measure. ``size`` is in base units (minutes, messages, KB); ``quoted_per`` defines the unit family."""

    size: float
    quoted_per: str


UNITS = {
    "seconds": Unit(1 / 60, "minute"),
    "minutes": Unit(1.0, "minute"),
    "sms": Unit(1.0, "sms"),
    "KB": Unit(1.0, "MB"),
    "MB": Unit(1024.0, "MB"),
    "GB": Unit(1024.0**2, "MB"),
    "TB": Unit(1024.0**3, "MB"),
}

# Size, in base units, of the unit that price lists quote for each family.
QUOTED_SIZES = {"minute": 1.0, "sms": 1.0, "MB": 1024.0}
