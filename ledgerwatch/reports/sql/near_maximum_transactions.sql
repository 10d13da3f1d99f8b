SELECT * FROM transfers QUALIFY amount > 0.9 * max(amount) OVER ()
