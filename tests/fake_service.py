"""A ``LiveService`` stub that needs no network. Its access key and all its responses are fake test data."""

import json
from urllib.parse import parse_qsl, urlsplit

from airstar.sources.live_service import LiveService
from tests.rows import START, from_epoch

ACCESS_KEY = "made-up key&1"


def fake_service(call_log, now=START, **options):
    """Create a ``LiveService`` whose transport returns canned responses and logs each request to a file."""
    latitudes = {"good": 1, "twin": 1, "throttled": 2, "garbled": 3, "São & Co": 4}

    def transport(url):
        query = dict(parse_qsl(urlsplit(url).query))
        with open(call_log, "a") as log:
            print(url.partition("&appid")[0], file=log)
        if query["appid"] != ACCESS_KEY:
            return 401, "{}"
        if query.get("q") == "silent":
            raise TimeoutError
        if "q" in query:
            return 200, json.dumps(
                [{"lat": latitudes[query["q"]], "lon": 0}]
                if query["q"] in latitudes
                else []
            )
        if "pollution" not in url:
            return 200, json.dumps(
                {"dt": now, "weather": [{"id": now % 7}], "main": {"temp": 280}}
            )
        reading = json.dumps({"list": [{"dt": now, "components": {"pm2_5": 3}}]})
        return {2: (429, "{}"), 3: (200, "<html>")}.get(
            float(query["lat"]), (200, reading)
        )

    options = {"connections": 2, "lookup_pause": 0} | options
    return LiveService(
        "https://feeds.invalid",
        ACCESS_KEY,
        transport=transport,
        clock=lambda: from_epoch(now),
        **options
    )
