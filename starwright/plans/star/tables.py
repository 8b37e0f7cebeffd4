"""Raw JSON schemas and specs for the five star schema tables. Each job adds its own storage layout.

Loads keep rows that violate a not-null or length constraint; the constraint audit reports them.
"""

from __future__ import annotations

from dataclasses import replace

from starwright.specs import TableSpec

EVENT_FIELDS = {
    "artist": "string",
    "auth": "string",
    "firstName": "string",
    "gender": "string",
    "itemInSession": "bigint",
    "lastName": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "sessionId": "bigint",
    "song": "string",
    "status": "bigint",
    "ts": "bigint",
    "userAgent": "string",
    "userId": "string",
}

SONG_FIELDS = {
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
    "num_songs": "int",
    "artist_id": "string",
    "artist_name": "string",
    "artist_location": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
}

SONGPLAYS = TableSpec(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key=("songplay_id",),
    required=("start_time", "user_id"),
    references={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
    generated=("songplay_id",),
)

HASHED_SONGPLAYS = replace(
    SONGPLAYS, columns={**SONGPLAYS.columns, "songplay_id": "string"}, generated=()
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
    required=("first_name", "last_name", "level"),
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
    required=("title", "artist_id"),
    widths={"title": 255, "artist_id": 255},
    references={"artist_id": "artists"},
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
    required=("name",),
    widths={"artist_id": 255, "name": 255},
)

SONGS_BY_ARTIST = replace(
    SONGS, bucket_by="artist_id", sort_by=("artist_id", "song_id")
)
ARTISTS_BY_ID = replace(ARTISTS, bucket_by="artist_id")

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
)

TEXT_WEEKDAY_TIME = replace(TIME, columns={**TIME.columns, "weekday": "string"})

STAR = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
