-- One row per user with standardised name, card, phone, sex, birthday and geography.
WITH /*clients*/
SELECT user_id, name, id_card, phone, sex, birthday, province, city, direction, income FROM clean_clients
