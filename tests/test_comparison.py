from math import comb

from tipoff.operators.comparison import sign_test


def test_sign_test_equals_exact_binomial_sums():
    assert abs(sign_test(1, 6) - 0.21875) < 1e-12 and sign_test(0, 0) == 1 and sign_test(0, 100) == 0
    for total in (1, 2, 17, 400, 3000):
        for fewer in (0, total // 3, total * 9 // 20, total // 2):
            exact = min(1.0, 2 * sum(comb(total, j) for j in range(fewer + 1)) / 2 ** total)
            assert abs(sign_test(fewer, total) - (exact if exact >= 1e-12 else 0)) < 1e-9
