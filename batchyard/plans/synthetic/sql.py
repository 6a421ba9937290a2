"""DuckDB SQL reference implementation of the pi estimate."""

PI_ESTIMATE = """
SELECT count(*) AS points, count(*) FILTER ((x - 0.5) ** 2 + (y - 0.5) ** 2 <= 0.25) AS inside,
       points - inside AS outside, 4 * inside / nullif(points, 0) AS pi_estimate
FROM (SELECT list_sum([(i >> d) % 2 / 2 ** (d + 1) FOR d IN range(40)]) AS x,
             list_sum([i // (3 ** d)::BIGINT % 3 / 3 ** (d + 1) FOR d IN range(26)]) AS y
      FROM (SELECT unnest(range(1, 10 * count(*) + 1)) AS i FROM purchases))
"""
