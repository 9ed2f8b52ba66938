"""The hand-made product feed shared by several tests: moderation order, resends and
restocks on a few products (ids, names and prices are made up for the tests)."""

from tests.tables import envelope, product

FEED = [
    (0, product("p1", "Pocket Camera", "electronics", "Arbor", 9000.00, 49, ["mobile"])),
    (1, product("p2", "Desk Lamp", "electronics", "Birch", 5000.00, 50, ["portable"])),
    (2, product("p1", "Pocket Camera", "electronics", "Arbor", 1000.00, 200, ["mobile"])),
    (3, product("p3", "Studio Monitor", "electronics", "Cedar", 7999.99, 10, ["audio"])),
    (4, product("p3", None, "electronics", "Cedar", 6000.01, 5, [])),
    (5, product("p4", "Gun", "toys", "Dune", 1999.99, 0, ["kids"])),
    (6, product("p5", "gun", "weapons", "Elm", 3000.00, 1, ["illegal"])),
    (7, product("p6", "gun", "toys", "Elm", 3000.00, 1, ["kids", "fake"])),
    (8, product("p7", "1984 the book", "books", "Elm", 3000.00, 1, ["fiction"])),
]

FEED_ROWS = [envelope(o, b) for o, b in FEED]
