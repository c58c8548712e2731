"""Explicit input schemas, so jobs avoid the extra scan needed for schema inference."""

VISITS = "array<struct<timestamp:bigint,url:string>>"
TERMS = "array<struct<term:int,tf:bigint>>"

RATINGS = "user_id bigint, item_id bigint, rating int, unix_epoch_time bigint"
FILMS = "item_id bigint, item_title string, release_date string"
LINES = "line_id bigint, file_name string, line string"
COURSES = "id bigint, lang string, description string"
AUDIENCE = "autousers array<string>"
HISTORIES = f"uid string, gender_age string, visits {VISITS}"
MESSAGES = "shard_id bigint, msg_offset bigint, arrived_at timestamp, payload binary"

TABLES = {
    "ratings": RATINGS,
    "films": FILMS,
    "rating_lines": LINES,
    "film_lines": LINES,
    "weblog": LINES,
    "audience": AUDIENCE,
    "courses": COURSES,
    "new_courses": f"{COURSES}, title string, provider string, tags array<string>",
    "course_requests": "course_id bigint",
    "stop_words": "word string",
    "labelled_visits": HISTORIES,
    "visit_messages": MESSAGES,
}
