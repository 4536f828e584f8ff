-- The markets' boxes in degrees, in order of precedence.
FROM (VALUES
    (1, 'PJM', 37, 42, -83, -74),
    (2, 'CISO', 32, 42, -125, -114),
    (3, 'ERCO', 26, 37, -107, -93),
    (4, 'MISO', 37, 49, -105, -82),
    (5, 'NYIS', 40.5, 45, -80, -71),
    (6, 'ISNE', 41, 48, -74, -66),
    (7, 'SWPP', 31, 41, -109, -94),
    (8, 'BPAT', 42, 49, -125, -110),
    (9, 'FPL', 24, 31, -88, -80),
    (10, 'TVA', 33, 37, -91, -81)
) AS boxes(precedence, code, south, north, west, east)
