"""Table columns, keys, sentinels and default job settings."""

from __future__ import annotations

# Placeholder values written when something could not be found or fetched.
NOT_FOUND = "Not Found"  # redirect page body without a script
NOT_AVAILABLE = "not available"  # image link/path, or change description, of a failed refresh
PLACEHOLDER_CHANGE_DATE = "1011999"  # date text of a failed change-history refresh

# Site settings of the tracked listing site and of the image store.
SITE_ROOT = "https://www.prixsuivi.example"
IMAGE_ROOT = "/mnt/media/listing-img"

# Default clock of the refresh jobs and the staleness window of change histories.
DEFAULT_AS_OF = "2024-07-03T12:00:00+00:00"
CHANGE_STALENESS_DAYS = 7
CHANGE_BATCH_SIZE = 1000
BOOTSTRAP_CHANGE_BATCH = 1000

# Listing id excluded from one provider's image table as it is consolidated.
EXCLUDED_IMAGE_IDS = ("d102114561",)
EXCLUSION_PROVIDER = "bienici"

# The three providers whose image tables are consolidated.
IMAGE_TABLES = ("figaro", "bienici", "aval")

# Sales filter of the cleaned sales table.
FOLLOWED_TOWNS = ("LEVALLOIS-PERRET", "ANGERS")
SALES_PROPERTY_TYPE = "Appartement"
SALES_PRICE_CAP = 1_000_000

# Published sales files: columns in file order after spaces become underscores.
SALES_COLUMNS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "no_voie",
    "type_voie",
    "voie",
    "code_postal",
    "commune",
    "code_departement",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
    "nombre_lots",
)
# The header line of a sales file, as published (spaces, not underscores).
SALES_HEADER = tuple(c.replace("_", " ") for c in SALES_COLUMNS)

# Raw listing columns, in table order.
LISTING_COLUMNS = (
    "id",
    "vue",
    "ville",
    "titre",
    "prix",
    "piec",
    "m2",
    "prix_m2",
    "depuis",
    "rendmt_brut",
    "source_link",
    "link",
    "update_date_main_table",
)

# Cleaned listing columns, in table order.
SILVER_LISTING_COLUMNS = (
    "id",
    "prix",
    "m2",
    "prix_m2",
    "seen_update_date",
    "nb_piece",
    "description",
    "rue",
    "ville",
    "created_date",
    "source_link",
    "link",
)

CHANGE_COLUMNS = ("id", "date_mddyyyy", "change_description", "link", "update_date_change")
CHANGE_KEY = ("id", "date_mddyyyy", "change_description")

IMAGE_COLUMNS = ("id", "image_link", "image_path", "update_date_image")
IMAGE_KEY = ("id", "image_link", "image_path")

# Search-result header cells and the column each becomes; the blank header is dropped.
SEARCH_HEADER_COLUMNS = {
    "vue le": "vue",
    "ville": "ville",
    "titre": "titre",
    "prix": "prix",
    "piec.": "piec",
    "m2": "m2",
    "prix/m2": "prix_m2",
    "depuis": "depuis",
    "rendmt brut": "rendmt_brut",
}

# Raw, cleaned and gold layers of the catalog.
LAYERS = ("bronze", "silver", "gold")
