"""Column groups and table schemas."""

KEY = "original_id"
SCALAR_COLUMNS = (
    "full_name",
    "current_title",
    "location",
    "about_me",
    "linkedin",
    "gender",
)
DERIVED_COLUMNS = (
    *SCALAR_COLUMNS,
    "skills",
    "current_company",
    "current_title_from_workexp",
    "past_experience",
)
VALUE_COLUMNS = (*DERIVED_COLUMNS, "full_json", "label")
TEXT_COLUMNS = (KEY, *VALUE_COLUMNS)
TIMESTAMP_COLUMNS = ("created_at", "last_updated")
WIDE_COLUMNS = (*TEXT_COLUMNS, *TIMESTAMP_COLUMNS)

WIDE_SCHEMA = ", ".join(
    [f"{name} string" for name in TEXT_COLUMNS]
    + [f"{name} timestamp_ntz" for name in TIMESTAMP_COLUMNS]
)

# Stored rows also have a search vector and lineage columns. Lineage records the change that created the row and the
# change or dump file element that last wrote it. Each lineage column is null if that write came from another source.
SEARCH_VECTOR = "search_vector"
LINEAGE_SCHEMA = "first_seq bigint, last_seq bigint, last_dump struct<landed_at timestamp_ntz, file_name string, position int>"
STORED_SCHEMA = f"{WIDE_SCHEMA}, {SEARCH_VECTOR} array<string>, {LINEAGE_SCHEMA}"

# Column metadata indicating that some rows still have a null search vector.
MISSING_VECTORS_METADATA = {"has_gaps": True}

SOURCE_SCHEMA = "id string, profile string, label string"
CHANGES_SCHEMA = (
    "seq bigint, op string, id string, old_id string, profile string, label string, "
    "changed_at timestamp_ntz, logged_at timestamp_ntz"
)
EDITS_SCHEMA = "edit_id bigint, original_id string, full_name string, full_json string, edited_at timestamp_ntz"
DUMP_FILES_SCHEMA = (
    "file_name string, label string, landed_at timestamp_ntz, content string"
)
CSV_FILES_SCHEMA = "file_name string, content string"
BACKUP_ROWS_SCHEMA = f"backup_name string, {WIDE_SCHEMA}"
BACKUP_CATALOG_SCHEMA = "table_name string, description string, created_at timestamp_ntz, record_count bigint"
JOBS_SCHEMA = "job_id string, profile_id string, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
JOB_LOG_SCHEMA = "job_id string, message string, created_at timestamp_ntz"
SEARCH_REQUESTS_SCHEMA = "request_id bigint, kind string, query_text string"
STOP_WORDS_SCHEMA = "word string"
