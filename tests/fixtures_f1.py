"""Two batches of made-up change messages with drift, repeats and malformed rows."""

from helpers import envelope

B1 = [
    envelope('{"Id":"1","Name":"Ann"}', "account", "Create", "m01"),
    envelope('{"Id":"2","City":"Oslo"}', "account", "Create", "m02"),
    envelope('{"Id":"1","Name":"Ann"}', "account", "Create", "m03"),
    envelope('{"Id":"7","Email":null}', "contact", "Create", "m04"),
    envelope("{}", "contact", "Create", "m05", close=False),
    envelope('{"Id":', "lead", "Create", "m06"),
    envelope('{"Id":"9"}', "lead", "Create", "m07"),
    envelope('{"Id":"8"}', None, "Create", "m08"),
]
B2 = [
    envelope('{"Id":"2","City":"Oslo"}', "account", "Create", "m09"),
    envelope('{"Id":"3","Fax":"555"}', "account", "Create", "m10"),
    envelope('{"Id":"3","Fax":"555"}', "account", "Update", "m11"),
    envelope('{"Id":"7","Email":null}', "contact", "Create", "m12"),
]
EXPECTED = {
    "m01": "loaded", "m02": "loaded", "m03": "dup_batch", "m04": "loaded", "m05": "bad_envelope",
    "m06": "bad_payload", "m07": "loaded", "m08": "no_entity", "m09": "dup_history", "m10": "loaded",
    "m11": "loaded", "m12": "dup_history",
}
