-- Invoices of known contracts with the owning client.
SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.vlr_parcela, i.status, i.data_pgto
FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
