-- Standardised claims, one row per claim: resent copies dropped, reversals kept.
WITH /*claims*/
SELECT pol_no, user_id, insur_code, claim_date, claim_item, claim_mnt FROM clean_claims
